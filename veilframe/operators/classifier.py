"""Recognizing personal data by its values, to choose masking methods.

Training rows are the values of a table's columns, labeled with their
column; the rules say which columns are personal and which method masks
them.  Each value becomes character 3-grams of its lower-cased text and of
its shape (digits as 9, letters as a), hashed into a sparse vector of counts,
and a multinomial naive Bayes model learns the column from them in one
aggregation pass over the training rows.  Rows are
split repeatably by a keyed hash of the row key, so the held-out accuracy is
measured on rows the model never saw.  Everything runs in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.hashing import keyed_hash

NUM_FEATURES = 1 << 16


def value_rows(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """(key, column_name, value) for every non-null, non-blank value of ``columns``."""
    stacked = df.select(
        F.col(key).alias("key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("v"),
    ).select("key", "v.column_name", "v.value")
    return stacked.where(F.col("value").isNotNull() & (F.trim("value") != ""))


def _features(df: DataFrame) -> DataFrame:
    text = F.lower(F.col("value"))
    shape = F.regexp_replace(F.regexp_replace(F.col("value"), "[0-9]", "9"), "\\p{L}", "a")
    return df.withColumn("chars", F.split(text, "")).withColumn("shape_chars", F.split(shape, ""))


def _with_all_grams(df: DataFrame) -> DataFrame:
    """Text 3-grams, shape 3-grams, the whole run-compressed shape and a length bucket."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.col("value"), "[0-9]", "9"), "\\p{L}", "a"), "(.)\\1+", "$1")
    whole = F.array(F.concat(F.lit("S:"), shape), F.concat(F.lit("L:"), F.least(F.length("value"), F.lit(40)).cast("string")))
    return df.withColumn(
        "all_grams",
        F.concat(F.col("grams"), F.transform(F.col("shape_grams"), lambda g: F.concat(F.lit("#"), g)), whole),
    )


def train(values: DataFrame, seed: str, train_share: int = 8) -> tuple[PipelineModel, DataFrame]:
    """Fit on keys with h('train') mod 10 < train_share; return the model and held-out predictions."""
    split = F.pmod(keyed_hash(seed, "train", F.col("key")), F.lit(10)) < F.lit(train_share)
    feats = _features(values)
    grams = NGram(n=3, inputCol="chars", outputCol="grams")
    shape_grams = NGram(n=3, inputCol="shape_chars", outputCol="shape_grams")
    feats = _with_all_grams(shape_grams.transform(grams.transform(feats)))
    tf = HashingTF(numFeatures=NUM_FEATURES, inputCol="all_grams", outputCol="features")
    label = StringIndexer(inputCol="column_name", outputCol="label", handleInvalid="keep")
    nb = NaiveBayes(modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[tf, label, nb]).fit(feats.where(split))
    held_out = model.transform(feats.where(~split))
    labels = model.stages[1].labels
    names = F.array(*[F.lit(x) for x in labels])
    return model, held_out.withColumn("predicted_column", F.get(names, F.col("prediction").cast("int")))


def column_report(held_out: DataFrame, personal: dict[str, str | None]) -> DataFrame:
    """Per column: held-out values, accuracy, most predicted column, personal flag and method."""
    per_col = held_out.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("holdout_values"),
        F.avg((F.col("predicted_column") == F.col("column_name")).cast("double")).alias("holdout_accuracy"),
        F.mode("predicted_column").alias("predicted_column"),
    )
    methods = F.create_map(*[x for c, m in personal.items() for x in (F.lit(c), F.lit(m))])
    return per_col.select(
        "column_name",
        F.element_at(methods, F.col("column_name")).isNotNull().alias("personal"),
        F.element_at(methods, F.col("predicted_column")).alias("suggested_method"),
        "predicted_column",
        "holdout_values",
        "holdout_accuracy",
    )
