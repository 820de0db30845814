"""Jobs and queries: each public function of the form ``f(spark, folder)`` reads
the masking data set from a folder of Parquet tables and returns a DataFrame."""
