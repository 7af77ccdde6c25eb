"""A reproducible shuffle of rows into shards, in which every place can be computed.

Rows are numbered from 0 in an order that depends on their values alone. A Feistel
network permutes the numbers: it is a bijection of the numbers below a power of
four, and a number that it sends beyond the last row is sent on until it falls among
them (cycle walking). Row ``r`` lands at place ``p``, which is slot ``p // shards`` of
shard ``p % shards``. The inverse finds the row of any slot, so that a reader can
start anywhere without a list of the shuffled rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutover.session import new_run_folder
from cutover.sources.sinks import staged

ROUNDS = 6
#: Rows are numbered bucket by bucket; a task sorts one bucket at a time.
BUCKETS = 4096
#: Rows equal in all columns are counted as one, and written out again in runs of at most this many.
RUN = 1 << 16


class Shuffle:
    """A seeded permutation of the numbers below ``rows``."""

    def __init__(self, rows: int, seed: int = 0):
        self.rows = rows
        self.half = max(1, (max(rows - 1, 1).bit_length() + 1) // 2)
        self.keys = np.random.default_rng(seed).integers(0, 2**63, ROUNDS, np.int64).astype(np.uint64)

    def _mixed(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (half + key) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (x ^ (x >> np.uint64(32))) & np.uint64((1 << self.half) - 1)

    def _once(self, x: np.ndarray, back: bool) -> np.ndarray:
        bits, low = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        left, right = x >> bits, x & low
        if back:
            for key in self.keys[::-1]:
                left, right = right ^ self._mixed(left, key), left
        else:
            for key in self.keys:
                left, right = right, left ^ self._mixed(right, key)
        return left << bits | right

    def _walked(self, numbers: np.ndarray, back: bool) -> np.ndarray:
        x = self._once(np.asarray(numbers).astype(np.uint64), back)
        while len(beyond := np.flatnonzero(x >= self.rows)):
            x[beyond] = self._once(x[beyond], back)
        return x.astype(np.int64)

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Where each row number lands."""
        return self._walked(rows, False)

    def rows_at(self, places: np.ndarray) -> np.ndarray:
        """Which row number lands at each place."""
        return self._walked(places, True)


def numbered(rows: DataFrame, number: str = "row") -> tuple[DataFrame, int]:
    """The rows, numbered from 0 without gaps and alike in every run, and how many they are.

    The order is that of a hash of all columns, then of the columns.

    Rows are written once to the shared work folder, and read for the sizes of the
    buckets and for the numbers in them. Rows equal in all columns take adjacent
    numbers. Keep the rows narrow, as all columns are sorted; maps cannot be.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    renamed = rows.select(*[c.alias(f"c{k}") for k, c in enumerate(columns)])
    names = renamed.columns
    counted = renamed.groupBy(*names).agg(F.count("*").alias("n"))
    bucket = F.pmod(F.xxhash64(*names), F.lit(BUCKETS)).cast("int")
    kept = staged(new_run_folder(rows.sparkSession, "rows"))(counted.select(bucket.alias("bucket"), "*"))
    total = kept.agg(F.sum("n")).first()[0] or 0
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy("bucket").agg(F.sum("n").alias("size")).select("bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("bucket").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    placed = kept.withColumn("first", F.coalesce(F.sum("n").over(within), F.lit(0))).join(F.broadcast(starts), "bucket")
    # Copies are few for most rows; a long run of them is made piece by piece.
    runs = placed.withColumn("run", F.explode(F.expr(f"sequence(0L, n - 1, {RUN}L)")))
    each = runs.withColumn("copy", F.explode(F.expr(f"sequence(run, least(n, run + {RUN}) - 1)")))
    at = (F.col("start") + F.col("first") + F.col("copy")).alias(number)
    return each.select(*[F.col(n).alias(c) for n, c in zip(names, rows.columns, strict=True)], at), total


def sharded(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; existing columns of these names are replaced.

    Shards differ by at most one row, and slots count from 0 in each. The result
    depends on the rows' values, ``shards`` and ``seed`` alone, not on files or
    tasks. NULLs are values like others, repeated rows get places of their own, and
    an empty table stays empty. See ``numbered`` for what the rows may hold.
    """
    rows = rows.drop("shard", "slot")
    number = "row_number"
    while number in rows.columns:
        number += "_"
    placed, total = numbered(rows, number)
    shuffle = Shuffle(total, seed)

    @F.arrow_udf("long")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(shuffle.places(numbers.to_numpy(zero_copy_only=False)))

    at = place(number)
    return placed.withColumn(number, at).select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.pmod(number, F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col(number) / shards).cast("long").alias("slot"),
    )
