"""Identity groups: ids of one person linked by shared e-mails and IBANs.

Links come from shared normalized attributes.  Instead of emitting all
pairs of ids that share a value, each value links its ids to the smallest of
them (a star), so edges grow linearly with the data even when one value is
held by a third of all rows.  The links are then followed by
contracting the graph, in rounds that grow with the logarithm of the longest
chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.iban import normalize_iban
from veilframe.functions.text import normalize_email
from veilframe.operators.components import connected_components
from veilframe.session import stored

PLACEHOLDER_EMAIL = "noreply@placeholder.test"


def attribute_keys(rows: DataFrame, id_col: str) -> DataFrame:
    """(id, key) for each linking attribute of a row: normalized e-mail or IBAN."""
    norm = rows.select(
        F.col(id_col).alias(id_col), normalize_email(F.col("email")).alias("email"), normalize_iban(F.col("iban")).alias("iban")
    )
    rows = norm
    email, iban = F.col("email"), F.col("iban")
    keys = F.array(
        F.when(email.isNotNull() & (email != "") & (email != PLACEHOLDER_EMAIL), F.concat(F.lit("e:"), email)),
        F.when(iban.isNotNull() & (iban != ""), F.concat(F.lit("i:"), iban)),
    )
    return rows.select(F.col(id_col).alias("id"), F.explode(F.array_compact(keys)).alias("key"))


def identity_groups(users: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, group_id, group_size) for every id of the table and its change history."""
    after_images = changes.where(F.col("op").isin("I", "U")).select(F.col("user_id").alias("id"), "email", "iban")
    attrs = users.select("id", "email", "iban").unionByName(after_images)
    keys = stored(attribute_keys(attrs, "id").distinct(), "identity-keys")  # read by both the hubs and the links
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"))
    components = connected_components(keys.join(hubs, "key"), "id", "hub").withColumnRenamed("node", "id")
    ids = users.select("id").unionByName(changes.select(F.col("user_id").alias("id"))).distinct()
    labels = ids.join(components, "id", "left").select("id", F.coalesce("component", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, on="label").select("id", F.col("label").alias("group_id"), "group_size")
