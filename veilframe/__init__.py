"""veilframe: repeatable masking of personal data on Spark.

The package turns user tables, change feeds and landed files into masked
copies whose fakes are repeatable per key, and profiles the data before and
after masking.  Everything is expressed with the DataFrame API so that Spark
plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
