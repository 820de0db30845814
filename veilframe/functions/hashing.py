"""Keyed hashing: the single source of every repeatable random choice.

A choice for key ``k`` under tag ``t`` is ``h(t)``: the integer of the first
15 hex digits (60 bits) of SHA-256 over the UTF-8 text ``seed|t|k``.  The
value depends only on seed, tag and key, never on partitioning or row order,
so a key receives the same fake in every table, file and run.  ``rand(seed)``
is avoided on purpose: its values move when the partition count changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(seed: str, tag: str, key: Column) -> Column:
    """``h(tag)`` for ``key`` as a non-negative bigint below 2**60.

    ``concat`` (not ``concat_ws``) keeps a null key null instead of letting
    every keyless row share one identity.
    """
    text = F.concat(F.lit(f"{seed}|{tag}|"), key.cast("string"))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def pick_index(hash_col: Column, n: int | Column) -> Column:
    """1-based position ``h mod n + 1`` into a list of ``n`` words."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return (F.pmod(hash_col, n_col.cast("bigint")) + F.lit(1)).cast("int")
