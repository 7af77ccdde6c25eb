"""Reconciliation of expected against actual rows, by key and by column.

``E`` is the expected table (the migration rules applied to the legacy data)
and ``A`` the actual one (what the migration produced); both share a key.

Completeness
    One aggregation over the tagged keys of both sides gives, per distinct key
    (NULL being one value), the number of expected and actual rows. Missing
    keys, unexpected keys and the five completeness counts all derive from it.

Column exceptions
    For every compared column ``c``: the distinct ``(k, c)`` pairs of ``E``
    rows whose non-NULL key occurs in ``A``, minus the pairs found among
    ``A``'s ``(k, c)`` pairs (NULL equal to NULL), each paired with every ``A``
    row of that key. Rows are compared whole before any cell is taken out of
    them: each side is reduced to its lowest and highest row per key, so copies
    combine before the shuffle and one row per key and side is joined. Nearly all
    keys have one distinct row on either side; their rows are compared there, and only
    cells that differ become rows. The other keys are few and take a long layout
    ``(key, column index, value)``, in which one aggregation decides which expected
    values no actual row carries. The number of shuffles does not grow with the
    number of columns, and no per-key list is ever built.

Values are compared natively (a type-aware text rendering that is one-to-one
for a column of one type) and reported as text: NULL stays NULL, decimals are
plain, dates are ``yyyy-MM-dd``. Where the two sides hold a column as different
numbers, both are first cast to the type that holds either, so 10.50 equals
10.5000; other differing types are compared as text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cutover.functions.columns import quoted, resolve
from cutover.functions.text import render_text

NO_EXCEPTIONS = "NO EXCEPTIONS"

# The five areas of the completeness report, in report order.
COMPLETENESS_AREAS = (
    "CORRECTLY_MIGRATED",
    "IN_SCOPE_NOT_MIGRATED",
    "MIGRATED_NOT_IN_SCOPE",
    "ACTUAL_ROWS",
    "EXPECTED_ROWS",
)

SAMPLE_SIZE = 100

# A key with more copies of its actual row is paired with them by a join.
FEW_COPIES = 100


def common_columns(expected: DataFrame, actual: DataFrame) -> list[str]:
    """Columns present in both tables, exactly as spelled, in ``expected``'s order."""
    theirs = set(actual.columns)
    return [c for c in expected.columns if c in theirs]


def compared_columns(
    expected: DataFrame, actual: DataFrame, key: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Default comparison scope: shared columns other than the key and ``exclude``."""
    skip = {key, *exclude}
    return [c for c in common_columns(expected, actual) if c not in skip]


def _value_type(expected: DataFrame, actual: DataFrame, column: str) -> tuple[str, str]:
    return expected.schema[column].dataType.simpleString(), actual.schema[column].dataType.simpleString()


@dataclass
class Reconciliation:
    """Lazy reconciliation reports for one expected/actual pair.

    Every method returns a DataFrame; nothing runs until it is written or
    collected. ``cutover.sources.sinks.write_reconciliation`` writes all reports.
    """

    expected: DataFrame
    actual: DataFrame
    key: str
    columns: list[str] | None = None
    table_name: str = "table"
    exclude: tuple[str, ...] = ()
    _columns: list[str] = field(init=False, repr=False)

    def __post_init__(self):
        self.key = resolve(self.expected, self.key)
        if self.columns is None:
            self._columns = compared_columns(self.expected, self.actual, self.key, self.exclude)
        else:
            self._columns = [c for c in self.columns if c != self.key]
        for c in self._columns:
            e_type, a_type = _value_type(self.expected, self.actual, c)
            if e_type.startswith("map") or a_type.startswith("map"):
                raise TypeError(f"column {c!r} is a map and cannot be compared")

    @property
    def compared(self) -> list[str]:
        return list(self._columns)

    # ---- completeness -------------------------------------------------

    def key_presence(self) -> DataFrame:
        """Per distinct key (NULL is one value): expected rows and actual rows."""
        k = self.key
        tagged = self.expected.select(
            quoted(k).alias("k"), F.lit(1).alias("e"), F.lit(0).alias("a")
        ).unionByName(self.actual.select(quoted(k).alias("k"), F.lit(0).alias("e"), F.lit(1).alias("a")))
        return tagged.groupBy("k").agg(F.sum("e").alias("e_rows"), F.sum("a").alias("a_rows"))

    def missing_keys(self, presence: DataFrame | None = None) -> DataFrame:
        """Distinct keys expected but absent from the actual table."""
        p = presence if presence is not None else self.key_presence()
        return p.where((F.col("e_rows") > 0) & (F.col("a_rows") == 0)).select(F.col("k").alias(self.key))

    def unexpected_keys(self, presence: DataFrame | None = None) -> DataFrame:
        """Distinct keys in the actual table that the rules do not expect."""
        p = presence if presence is not None else self.key_presence()
        return p.where((F.col("a_rows") > 0) & (F.col("e_rows") == 0)).select(F.col("k").alias(self.key))

    def completeness_counts(self, presence: DataFrame | None = None) -> DataFrame:
        """Five rows ``(table_name, area, count)``; counts are 0 for empty inputs."""
        p = presence if presence is not None else self.key_presence()
        zero = F.lit(0).cast("bigint")
        totals = p.agg(
            F.coalesce(
                F.sum(F.when(F.col("k").isNotNull() & (F.col("a_rows") > 0), F.col("e_rows"))), zero
            ).alias("m"),
            F.count(F.when((F.col("e_rows") > 0) & (F.col("a_rows") == 0), 1)).alias("i"),
            F.count(F.when((F.col("a_rows") > 0) & (F.col("e_rows") == 0), 1)).alias("u"),
            F.coalesce(F.sum("a_rows"), zero).alias("a"),
            F.coalesce(F.sum("e_rows"), zero).alias("e"),
        )
        stacked = totals.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(area).alias("area"), F.col(c).cast("bigint").alias("count"))
                        for area, c in zip(COMPLETENESS_AREAS, ["m", "i", "u", "a", "e"])
                    ]
                )
            )
        )
        return stacked.select(F.lit(self.table_name).alias("table_name"), "area", "count")

    def migrated_rows(self) -> DataFrame:
        """Whole expected rows whose non-NULL key occurs in the actual table; repeats kept."""
        k = self.key
        keys = self.actual.select(quoted(k).alias("__k")).where(F.col("__k").isNotNull())
        # Keys of a wide table are far larger than Spark estimates, so they may not be broadcast.
        return self.expected.hint("merge").join(keys, quoted(k) == F.col("__k"), "left_semi")

    # ---- column exceptions ---------------------------------------------

    def _common_type(self, column: str) -> str:
        sides = [df.select(quoted(column).alias("v")) for df in (self.expected, self.actual)]
        if all(isinstance(side.schema["v"].dataType, NumericType) for side in sides):
            return sides[0].union(sides[1]).schema["v"].dataType.simpleString()
        return "string"

    def _cells(self, df: DataFrame) -> DataFrame:
        """The rows with a key, as ``k`` and an array of the compared values."""
        cells = []
        for c in self._columns:
            e_type, a_type = _value_type(self.expected, self.actual, c)
            value, data_type = quoted(c), e_type
            if e_type != a_type:
                data_type = self._common_type(c)
                value = value if data_type == "string" else value.cast(data_type)
            cells.append(render_text(value, data_type))
        k = quoted(self.key)
        return df.where(k.isNotNull()).select(k.alias("k"), F.array(*cells).alias("cells"))

    def exceptions(self) -> DataFrame:
        """Long exception rows ``(key, column_name, expected_value, actual_value)``."""
        if not self._columns:
            return self._empty_exceptions()
        expected, actual = self._cells(self.expected), self._cells(self.actual)
        e_rows = expected.groupBy("k").agg(F.min("cells").alias("e"), F.max("cells").alias("e_high"))
        a_rows = actual.groupBy("k").agg(
            F.min("cells").alias("a"), F.max("cells").alias("a_high"), F.count(F.lit(1)).alias("copies")
        )
        # Whole rows are far larger than Spark estimates arrays to be, so neither side may be broadcast.
        # Both are grouped by key already, which spares a merge join its shuffles.
        keys = e_rows.hint("merge").join(a_rows, "k")
        single = (F.col("e") == F.col("e_high")) & (F.col("a") == F.col("a_high")) & (F.col("copies") <= FEW_COPIES)
        differing = F.expr(
            "filter(transform(e, (v, i) -> struct(i, v AS expected_value, a[i] AS actual_value)), "
            "c -> NOT (c.expected_value <=> c.actual_value))"
        )
        found = (
            keys.where(single & (F.col("e") != F.col("a")))
            .select("k", "copies", F.inline(differing))
            .select("k", "i", "expected_value", "actual_value", F.explode(F.expr("sequence(1, int(copies))")))
            .drop("col")
        )
        several = keys.where(~single).select("k")
        rest = _exceptions_by_value(expected.join(several, "k", "left_semi"), actual.join(several, "k", "left_semi"))
        names = F.array(*[F.lit(c) for c in self._columns])
        return found.unionByName(rest).select(
            F.col("k").alias(self.key),
            F.element_at(names, F.col("i") + 1).alias("column_name"),
            "expected_value",
            "actual_value",
        )

    def _empty_exceptions(self) -> DataFrame:
        spark = self.expected.sparkSession
        schema = f"`{self.key}` string, column_name string, expected_value string, actual_value string"
        return spark.createDataFrame([], schema)

    def exception_report(self, exceptions: DataFrame | None = None) -> DataFrame:
        """The exceptions, or a single ``NO EXCEPTIONS`` row when there are none."""
        ex = exceptions if exceptions is not None else self.exceptions()
        return with_marker(ex, self.key)

    def exception_sample(self, exceptions: DataFrame | None = None, size: int = SAMPLE_SIZE) -> DataFrame:
        """At most ``size`` exceptions per column: the first by key, expected, actual (NULLs first)."""
        ex = exceptions if exceptions is not None else self.exceptions()
        return sample_per_column(ex, self.key, size)

    def exception_summary(self, report: DataFrame | None = None) -> DataFrame:
        """Report rows per column; a clean run gives ``('NO EXCEPTIONS', 1)``.

        Without a written ``report`` the exceptions are counted per column
        first, and the marker row is added to that small result.
        """
        if report is not None:
            return report.groupBy("column_name").agg(F.count(F.lit(1)).alias("count"))
        per_column = self.exceptions().groupBy("column_name").agg(F.count(F.lit(1)).alias("count"))
        # The emptiness test reads the same columns as the rows themselves, so
        # both branches share one plan and Spark computes it once.
        marker = (
            per_column.agg(F.count(F.struct("column_name", "count")).alias("n"))
            .where(F.col("n") == 0)
            .select(F.lit(NO_EXCEPTIONS).alias("column_name"), F.lit(1).cast("bigint").alias("count"))
        )
        return per_column.unionByName(marker)


def _exceptions_by_value(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Exceptions ``(k, i, expected_value, actual_value)`` of keys with any number of rows, cell by cell."""
    e_long = expected.select("k", F.posexplode("cells").alias("i", "v"))
    a_long = actual.select("k", F.posexplode("cells").alias("i", "v"))
    grouped = (
        e_long.withColumns({"in_e": F.lit(1), "in_a": F.lit(0)})
        .unionByName(a_long.withColumns({"in_e": F.lit(0), "in_a": F.lit(1)}))
        .groupBy("k", "i", "v")
        .agg(F.max("in_e").alias("in_e"), F.max("in_a").alias("in_a"))
    )
    unmatched = grouped.where("in_e = 1 AND in_a = 0").select("k", "i", F.col("v").alias("expected_value"))
    return unmatched.join(a_long.withColumnRenamed("v", "actual_value"), ["k", "i"])


def with_marker(exceptions: DataFrame, key: str) -> DataFrame:
    """Append one all-``NO EXCEPTIONS`` row when ``exceptions`` is empty.

    Every column of the report is text, the key included, so the marker fits
    whatever the key's type.

    The marker comes from a global count filtered to zero, so the plan stays
    lazy and needs no join. The count reads every column the rows carry, so
    both branches share one plan and Spark computes the exceptions once.
    """
    columns = [key, "column_name", "expected_value", "actual_value"]
    marker = (
        exceptions.agg(F.count(F.struct(*[quoted(c) for c in columns])).alias("n"))
        .where(F.col("n") == 0)
        .select(*[F.lit(NO_EXCEPTIONS).cast("string").alias(c) for c in columns])
    )
    rows = exceptions.select(quoted(key).cast("string").alias(key), "column_name", "expected_value", "actual_value")
    return rows.unionByName(marker)


def without_marker(report: DataFrame, key: str) -> DataFrame:
    """The report rows other than the clean-run marker."""
    is_marker = (
        (quoted(key) == NO_EXCEPTIONS)
        & (F.col("column_name") == NO_EXCEPTIONS)
        & (F.col("expected_value") == NO_EXCEPTIONS)
        & (F.col("actual_value") == NO_EXCEPTIONS)
    )
    return report.where(~F.coalesce(is_marker, F.lit(False)))


def sample_per_column(exceptions: DataFrame, key: str, size: int = SAMPLE_SIZE) -> DataFrame:
    """First ``size`` rows per column, ordered by key, expected and actual text.

    ``row_number`` with a limit lets Spark keep only the top rows of each
    column in every task before the shuffle, so the shuffle stays small even
    when one column holds most exceptions.
    """
    order = Window.partitionBy("column_name").orderBy(
        quoted(key).asc_nulls_first(),
        F.col("expected_value").asc_nulls_first(),
        F.col("actual_value").asc_nulls_first(),
    )
    return (
        exceptions.withColumn("__rn", F.row_number().over(order))
        .where(F.col("__rn") <= size)
        .drop("__rn")
        .select(quoted(key), "column_name", "expected_value", "actual_value")
    )
