"""Customer migration rules: derive the expected target customers from the legacy master.

The steps run in the order below, because the order changes the result (for
example, defaults come last so they are never remapped, and address line 3 is
merged into line 2 before it is blanked):

1. keep open records outside the excluded branches (on the *old* branch code);
2. ``ext_ref_no`` = old customer number tagged with the source suffix;
3. re-key through the crosswalk (every crosswalk match yields a row);
4. country, nationality, exposure country: COUNTRY map, then fixed overrides;
5. a NULL short name takes the (new) customer number;
6. repeated short names become prefix + ``_`` + customer number;
7. BRANCH map on both branch columns;
8. a repeated identity document (name and value concatenated) is blanked;
9. CATEGORY map on the category, CCY map on the limit currency;
10. self-references that are set point at the new customer number;
11. address line 3 is merged into line 2;
12. fields the target must not inherit are blanked;
13. NULLs take the target's defaults.

Duplicates for steps 6 and 8 are counted over the same rows, since neither
step changes the columns the other one counts. Counting reads the rows once
per key on top of the main path; a job that writes the result passes
``stage`` to write the re-keyed rows once and count from that table instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions import fills, text
from cutover.functions.columns import replace_columns
from cutover.operators import scope
from cutover.operators.duplicates import flag_repeated, id_key
from cutover.operators.lookup import CodeMaps, rekey, remap, remap_values

KEY = "customer_no"

# Fixed country overrides applied to the output of the COUNTRY map.
COUNTRY_OVERRIDES = {"NGA": "NG", "CHN": "CHS"}

COUNTRY_COLUMNS = ["country", "nationality", "exposure_country"]
BRANCH_COLUMNS = ["local_branch", "liab_br"]
SELF_REFERENCES = ["liability_no", "fx_netting_customer", "elcm_customer_no", "introducer"]
BLANKED = ["address_line3", "auto_cust_ac_no", "rm_id", "group_code", "charge_group", "tax_group"]

# Defaults of the target system for NULL customer fields.
CUSTOMER_DEFAULTS = {
    "frozen": "N",
    "deceased": "N",
    "whereabouts_unknown": "N",
    "aml_required": "N",
    "individual_tax_cert_reqd": "N",
    "consol_tax_cert_reqd": "N",
    "rp_customer": "N",
    "cls_participant": "N",
    "unadvised": "N",
    "auto_create_account": "N",
    "cls_ccy_allowed": "D",
    "language": "ENG",
    "limit_ccy": "NGN",
    "nationality": "NG",
    "country": "NG",
    "exposure_country": "NG",
}

CODE_DOMAINS = ("COUNTRY", "BRANCH", "CATEGORY", "CCY")


def external_reference(df: DataFrame) -> DataFrame:
    """Append ``ext_ref_no``: the old customer number tagged as coming from the source."""
    return text.tag(df, "ext_ref_no", KEY)


def remap_countries(df: DataFrame, maps: CodeMaps, columns=COUNTRY_COLUMNS) -> DataFrame:
    """COUNTRY map, then the fixed overrides on its output (so NIG -> NGA -> NG)."""
    return remap_values(remap(df, columns, maps.mapping("COUNTRY")), columns, COUNTRY_OVERRIDES)


def disambiguate_and_blank_ids(df: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Steps 5, 6 and 8: fill and disambiguate short names, blank repeated identity documents."""
    filled = fills.backfill(df, "short_name", KEY)
    if stage is not None:
        filled = stage(filled)
    flagged = flag_repeated(
        filled,
        {
            "__name_repeated": F.col("short_name"),
            "__id_repeated": id_key(F.col("unique_id_name"), F.col("unique_id_value")),
        },
    )
    renamed = F.when(
        F.col("__name_repeated"),
        F.concat_ws("_", F.substring(F.col("short_name"), 1, 10), F.col(KEY)),
    ).otherwise(F.col("short_name"))
    out = replace_columns(
        flagged,
        {
            "short_name": renamed,
            "unique_id_name": F.when(~F.col("__id_repeated"), F.col("unique_id_name")),
            "unique_id_value": F.when(~F.col("__id_repeated"), F.col("unique_id_value")),
        },
    )
    return out.drop("__name_repeated", "__id_repeated")


def expected_customers(
    legacy_customer: DataFrame,
    crosswalk: DataFrame,
    maps: CodeMaps,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """All thirteen customer rules in order; returns the legacy columns plus ``ext_ref_no``.

    ``stage``, when given, materialises the re-keyed rows before duplicates
    are counted (for example ``cutover.sources.sinks.staged``).
    """
    df = scope.customers_in_scope(legacy_customer)
    df = external_reference(df)
    df = rekey(df, KEY, crosswalk)
    df = remap_countries(df, maps)
    df = disambiguate_and_blank_ids(df, stage)
    df = remap(df, BRANCH_COLUMNS, maps.mapping("BRANCH"))
    df = remap(df, "customer_category", maps.mapping("CATEGORY"))
    df = remap(df, "limit_ccy", maps.mapping("CCY"))
    df = fills.repoint(df, SELF_REFERENCES, KEY)
    df = text.merge_lines(df, "address_line2", "address_line3")
    df = fills.blank(df, BLANKED)
    df = fills.with_defaults(df, CUSTOMER_DEFAULTS)
    return df
