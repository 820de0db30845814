"""One index of 64-bit fingerprints over all blocks of a corpus, divided into shards by value.

A block of documents sends each fingerprint it holds once, in ascending order,
to the shard of its value range; the shard answers in the same order.  Sender
and receiver therefore need no positions, and a fingerprint that very many
documents share costs a shard one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from veilframe.llm.frames import shuffle_partitions

ENTRY_SCHEMA = "shard int, block long, held binary"


class Shards:
    """``count`` equal ranges of the 64-bit integers."""

    def __init__(self, count: int):
        self.edges = np.array([-(-(s << 64) // count) for s in range(count)], dtype=np.uint64)
        self.width = ((1 << 64) // count).bit_length() + 7 >> 3

    @classmethod
    def of(cls, spark: SparkSession) -> Shards:
        """As many as the session's shuffles suggest; from 256 on, an entry takes 7 bytes instead of 8."""
        return cls(max(256, 2 * shuffle_partitions(spark)))

    def bounds(self, ascending: np.ndarray) -> np.ndarray:
        return np.append(np.searchsorted(ascending, self.edges), len(ascending))

    def entries(self, ascending: np.ndarray, block: int) -> pa.Table:
        """Rows of ENTRY_SCHEMA for the distinct fingerprints of one block.

        Entries hold the distance from the shard's lower edge, highest bytes
        of all values first: those hardly change and compress well.
        """
        bounds = self.bounds(ascending)
        full = np.flatnonzero(np.diff(bounds))
        held = []
        for s in full:
            part = (ascending[bounds[s] : bounds[s + 1]] - self.edges[s]).astype(">u8").view(np.uint8).reshape(-1, 8)
            held.append(np.ascontiguousarray(part[:, 8 - self.width :].T).tobytes())
        return pa.table({"shard": pa.array(full, pa.int32()), "block": pa.array([block] * len(full), pa.int64()), "held": pa.array(held, pa.binary())})

    def values(self, held: list[pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
        """Entries of several blocks of one shard as integers, and where each block's end."""
        parts = [np.frombuffer(x.as_buffer(), dtype=np.uint8).reshape(self.width, -1) for x in held]
        ends = np.cumsum([p.shape[1] for p in parts])
        out = np.zeros((ends[-1], 8), dtype=np.uint8)
        for p, end in zip(parts, ends, strict=True):
            out[end - p.shape[1] : end, 8 - self.width :] = p.T
        return out.view(">u8").ravel().astype(np.uint64), ends
