"""Lookups, code remaps and re-keying.

Three kinds of table drive the rules, each with its own semantics:

* **code maps** (``domain, src_code, dst_code``): one hop per column. A value
  equal to a source code takes its target, even a NULL target; other values
  and NULLs stay; ``a->b, b->c`` sends ``a`` to ``b``. Identical repeated rows
  count once. A source code with two different non-NULL targets is a conflict
  that fails the job (see ``CodeMaps``).
* **attribute lookups** (class map, class master, ledger lines): a left join
  that *replaces* the looked-up columns; a miss gives NULL, and rows of one
  key that disagree fail the job.
* **crosswalks** (old key -> new key): a left join where a miss or a NULL
  target keeps the old key, and every matching crosswalk row yields a row.

Code maps and attribute lookups are small fixed tables, which Spark broadcasts by
their size. Crosswalks and entity tables grow with the data and are joined by a merge:
Spark knows only the size of their compressed files, and a list of numbers takes
about ten times that in the driver's memory. Building a plan runs no Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import as_list, helper_name, quoted, replace_columns, resolve
from cutover.operators.skew import salted_left_join


class CodeMapConflict(ValueError):
    """A source code maps to two different targets within one domain."""


CONFLICT_MESSAGE = "code map sends one source code to different targets"


class CodeMaps:
    """One-hop code maps, one per domain, from a ``code_map`` table.

    Per domain and non-NULL source code the target is the one non-NULL
    ``dst_code``; a NULL target next to a non-NULL one carries no code. A
    source code with two different non-NULL targets is a conflict. With
    ``null_is_code=True`` a NULL target counts as a code of its own, so such
    a pair is a conflict too.

    The maps are lazy: a conflicting code turns into an error raised while the
    map is read, which fails any job that uses it. ``validate`` checks every
    requested domain eagerly with one small aggregation, for jobs that must
    fail before they write anything.
    """

    def __init__(
        self,
        code_map: DataFrame,
        domains: Iterable[str] | None = None,
        domain_col: str = "domain",
        src_col: str = "src_code",
        dst_col: str = "dst_code",
        null_is_code: bool = False,
    ):
        d, s, t = quoted(domain_col), quoted(src_col), quoted(dst_col)
        self._pairs = code_map.where(s.isNotNull()).select(
            d.alias("domain"), s.alias("src"), t.alias("dst")
        )
        self.domains = None if domains is None else list(domains)
        self.null_is_code = null_is_code

    def _conflict(self) -> Column:
        conflict = F.coalesce(F.min("dst") != F.max("dst"), F.lit(False))
        if self.null_is_code:
            conflict = conflict | (F.bool_or(F.col("dst").isNull()) & F.max("dst").isNotNull())
        return conflict.alias("conflict")

    def validate(self) -> "CodeMaps":
        """Raise ``CodeMapConflict`` now if any requested domain has a conflicting code."""
        pairs = self._pairs if self.domains is None else self._pairs.where(F.col("domain").isin(*self.domains))
        bad = (
            pairs.groupBy("domain", "src")
            .agg(self._conflict())
            .where("conflict")
            .groupBy("domain")
            .agg(F.count(F.lit(1)).alias("codes"), F.min("src").alias("example"))
            .collect()
        )
        if bad:
            detail = ", ".join(f"{r['domain']} ({r['codes']} codes, e.g. {r['example']!r})" for r in bad)
            raise CodeMapConflict(f"{CONFLICT_MESSAGE}: {detail}")
        return self

    def mapping(self, domain: str) -> DataFrame:
        """The ``(src, dst)`` pairs of one domain, unique by ``src``.

        Grouping by the source code alone tells Spark the map is unique on its
        join key, so a remap whose result is never used is dropped from the
        plan. Reading a conflicting code raises an error that fails the job.
        """
        message = F.concat(F.lit(f"{CONFLICT_MESSAGE}: {domain} "), F.col("src"))
        codes = (
            self._pairs.where(F.col("domain") == domain)
            .groupBy("src")
            .agg(F.max("dst").alias("dst"), self._conflict())
        )
        return codes.select(
            "src", F.when(F.col("conflict"), F.raise_error(message)).otherwise(F.col("dst")).alias("dst")
        )


def clean_code_map(code_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The map with one row per domain and source code, and the rows of codes that have several non-NULL targets.

    Rows without a source code are dropped, identical ones count once, and a NULL target
    yields to another one. Chains stay as they are.
    """
    codes = code_map.where(F.col("src_code").isNotNull()).groupBy("domain", "src_code")
    targets = codes.agg(F.max("dst_code").alias("dst_code"), (F.min("dst_code") != F.max("dst_code")).alias("torn"))
    torn = targets.where("torn").select("domain", "src_code")
    conflicts = code_map.join(torn, ["domain", "src_code"], "left_semi").select("domain", "src_code", "dst_code").distinct()
    return targets.drop("torn"), conflicts


def remap(df: DataFrame, columns: str | Iterable[str], mapping: DataFrame) -> DataFrame:
    """Pass each column through a one-hop ``(src, dst)`` mapping.

    A value equal to some ``src`` takes its ``dst`` (even NULL); other values
    and NULLs are kept. ``mapping`` must be unique by ``src`` (see ``CodeMaps``).
    Codes are text: a column of another type is refused, as 7 and '007' would never meet.
    """
    out = df
    types = dict(df.dtypes)
    for name in as_list(columns):
        c = resolve(out, name)
        if types[c] != "string":
            raise TypeError(f"column {c!r} holds {types[c]}, not text, and can't take codes")
        hs, hd, hh = helper_name(out, "src"), helper_name(out, "dst"), helper_name(out, "hit")
        m = mapping.select(F.col("src").alias(hs), F.col("dst").alias(hd), F.lit(True).alias(hh))
        joined = out.join(m, F.col(c) == F.col(hs), "left")
        out = joined.withColumn(c, F.when(F.col(hh), F.col(hd)).otherwise(F.col(c))).drop(hs, hd, hh)
    return out


def remap_values(df: DataFrame, columns: str | Iterable[str], overrides: Mapping[str, str | None]) -> DataFrame:
    """Apply a small fixed ``{old: new}`` map written in the rules, one hop, as a CASE expression."""

    def rewrite(c: Column) -> Column:
        expr = None
        for old, new in overrides.items():
            cond = c == F.lit(old)
            expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
        return c if expr is None else expr.otherwise(c)

    return replace_columns(df, {resolve(df, n): rewrite(quoted(resolve(df, n))) for n in as_list(columns)})


def attach(
    df: DataFrame,
    other: DataFrame,
    left_key: str,
    right_key: str,
    columns: Mapping[str, str],
    hot: DataFrame | None = None,
    spread_by: list[str] | None = None,
    salt_column: str | None = None,
) -> DataFrame:
    """Left join ``other`` on differently named keys and append its columns.

    ``columns`` maps new column names to columns of ``other``. Every matching
    row of ``other`` yields a row; a miss (or NULL key) gives NULLs. With
    ``hot`` (a list of hot key values, see ``cutover.operators.skew``) the
    rows of those keys are spread over several tasks by a hash of
    ``spread_by``; ``salt_column`` keeps (or reuses) the salt, see
    ``salted_left_join``.
    """
    hk = helper_name(df, "rkey")
    right = other.select(
        quoted(resolve(other, right_key)).alias(hk),
        *[quoted(resolve(other, src)).alias(new) for new, src in columns.items()],
    )
    lk = resolve(df, left_key)
    if hot is not None:
        joined = salted_left_join(df, right, lk, hk, hot, spread_by=spread_by, salt_column=salt_column)
    else:
        joined = df.join(right.hint("merge"), quoted(lk) == F.col(hk), "left")
    return joined.drop(hk)


def lookup_replace(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    take: Mapping[str, str],
) -> DataFrame:
    """Replace columns of ``df`` with those of the ``table`` row matching on ``on``.

    ``on`` maps columns of ``df`` to key columns of ``table``; ``take`` maps
    columns of ``df`` to the ``table`` columns that replace them. A miss, or a
    NULL in any key, gives NULL in every taken column. Identical repeated rows
    of ``table`` count once; rows of one key that disagree raise an error when
    read, so the row count never changes. Grouping ``table`` by its key also
    lets Spark drop the join when none of the taken columns is used.
    """
    keys = {resolve(df, a): b for a, b in on.items()}
    helpers = {a: helper_name(df, f"k{i}") for i, a in enumerate(keys)}
    vals = {resolve(df, a): helper_name(df, f"v{i}") for i, a in enumerate(take)}
    take_src = dict(zip(vals, take.values()))
    message = F.lit(f"lookup table has different rows for one key of {list(on.values())}")
    right = (
        table.select(
            *[quoted(resolve(table, b)).alias(helpers[a]) for a, b in keys.items()],
            *[quoted(resolve(table, take_src[a])).alias(h) for a, h in vals.items()],
        )
        .groupBy(*helpers.values())
        .agg(
            *[
                F.when(F.min(h) != F.max(h), F.raise_error(message)).otherwise(F.max(h)).alias(h)
                for h in vals.values()
            ]
        )
    )
    cond = None
    for a, h in helpers.items():
        c = quoted(a) == F.col(h)
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "left")
    replaced = joined.withColumns({c: F.col(h) for c, h in vals.items()})
    return replaced.drop(*helpers.values(), *vals.values())


def rekey(
    df: DataFrame,
    key: str,
    crosswalk: DataFrame,
    source: str = "source_customer",
    dest: str = "dest_customer",
    hot: DataFrame | None = None,
    spread_by: list[str] | None = None,
    salt_column: str | None = None,
) -> DataFrame:
    """Re-key through a crosswalk: ``key`` becomes the non-NULL ``dest`` of each matching row.

    A row with no crosswalk match (or a NULL key) is kept unchanged; a NULL
    ``dest`` keeps the old key. Repeated or conflicting crosswalk rows
    multiply rows, and chains are not followed (one hop). With ``hot`` the
    rows of hot keys are spread over several tasks.
    """
    k = resolve(df, key)
    hs, hd = helper_name(df, "xsrc"), helper_name(df, "xdst")
    xw = crosswalk.select(quoted(resolve(crosswalk, source)).alias(hs), quoted(resolve(crosswalk, dest)).alias(hd))
    if hot is not None:
        joined = salted_left_join(df, xw, k, hs, hot, spread_by=spread_by, salt_column=salt_column)
    else:
        joined = df.join(xw.hint("merge"), quoted(k) == F.col(hs), "left")
    return joined.withColumn(k, F.coalesce(F.col(hd), quoted(k))).drop(hs, hd)
