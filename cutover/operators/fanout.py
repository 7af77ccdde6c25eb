"""Forecast of the rows that lookups with repeated keys add.

A left join yields a row for every match. Keys that the lookup table holds several
times therefore multiply rows, which later shows as duplicates in the target. The
forecast compares key counts of both sides, so it costs two small aggregations and
never makes the rows it warns of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import quoted, resolve


class RowsMultiplied(ValueError):
    """Lookups of a transform would multiply its rows."""


def extra_rows(df: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Keys of ``df`` that ``table`` holds more than once: ``key_value, input_rows, lookup_rows, extra_rows``.

    A left join of the two adds exactly ``extra_rows`` rows for the key. NULL keys match nothing.
    """
    k, t = quoted(resolve(df, key)), quoted(resolve(table, table_key))
    inputs = df.where(k.isNotNull()).groupBy(k.alias("key_value")).agg(F.count(F.lit(1)).alias("input_rows"))
    repeated = (
        table.where(t.isNotNull()).groupBy(t.alias("key_value")).agg(F.count(F.lit(1)).alias("lookup_rows")).where("lookup_rows > 1")
    )
    extra = F.col("input_rows") * (F.col("lookup_rows") - 1)
    return inputs.join(repeated, "key_value").withColumn("extra_rows", extra)


def require_none(forecast: DataFrame) -> None:
    """Raise ``RowsMultiplied`` if any lookup (column ``lookup``) of the forecast adds rows."""
    found = forecast.groupBy("lookup").agg(F.count(F.lit(1)).alias("keys"), F.sum("extra_rows").alias("extra")).orderBy("lookup").collect()
    if found:
        raise RowsMultiplied("; ".join(f"{r['lookup']}: {r['keys']} repeated keys add {r['extra']} rows" for r in found))
