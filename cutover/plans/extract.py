"""Extract stage: split the merged target tables into pre-existing and migrated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cutover.functions.columns import quoted
from cutover.operators import scope, split
from cutover.sources.sinks import read_split_part, write_dataset, write_split
from cutover.sources.tables import ACCOUNT, CUSTOMER, TableSet


# The order of the customer columns in the legacy master; the split's files follow it.
CUSTOMER_LAYOUT = (
    "customer_no customer_type record_stat auth_stat local_branch liab_br country nationality exposure_country "
    "short_name full_name unique_id_name unique_id_value customer_category limit_ccy liability_no "
    "fx_netting_customer elcm_customer_no introducer address_line1 address_line2 address_line3 auto_cust_ac_no "
    "rm_id group_code charge_group tax_group frozen deceased whereabouts_unknown aml_required "
    "individual_tax_cert_reqd consol_tax_cert_reqd rp_customer cls_participant unadvised auto_create_account "
    "cls_ccy_allowed language cif_creation_date checker_dt_stamp"
).split()


def align_to(df: DataFrame, layout: list[str]) -> DataFrame:
    """Order columns as in ``layout`` where present, then the remaining ones in their order."""
    own = {c.lower(): c for c in df.columns}
    first = [own[c.lower()] for c in layout if c.lower() in own]
    rest = [c for c in df.columns if c not in first]
    return df.select(*[quoted(c) for c in first + rest])


def customer_split(tables: TableSet) -> DataFrame:
    """Target customers tagged 'data1' (key in the pre-cutover list) or 'data2' (added)."""
    tagged = split.split_by_baseline(tables.core_customer, "customer_no", tables.baseline_keys(CUSTOMER))
    return align_to(tagged, CUSTOMER_LAYOUT)


def account_split(tables: TableSet) -> DataFrame:
    """Target accounts tagged 'data1' (key in the pre-cutover list) or 'data2' (added)."""
    return split.split_by_baseline(tables.core_account, "cust_ac_no", tables.baseline_keys(ACCOUNT))


def customer_split_by_upload(tables: TableSet) -> DataFrame:
    """Target customers tagged 'data2' when uploaded by the migration, else 'data1'."""
    tagged = split.split_by_upload(tables.core_customer, "customer_no", tables.upload_keys(CUSTOMER))
    return align_to(tagged, CUSTOMER_LAYOUT)


def account_split_by_upload(tables: TableSet) -> DataFrame:
    """Target accounts tagged 'data2' when uploaded by the migration, else 'data1'."""
    return split.split_by_upload(tables.core_account, "cust_ac_no", tables.upload_keys(ACCOUNT))


def customer_split_by_two_lists(tables: TableSet) -> DataFrame:
    """Target customers flagged by the pre-cutover list and by the crosswalk's targets."""
    xw = tables.customer_xwalk.select("dest_customer")
    flagged = split.split_by_two_lists(tables.core_customer, "customer_no", tables.baseline_keys(CUSTOMER), xw)
    return align_to(flagged, CUSTOMER_LAYOUT)


def migrated_customers_actual(tables: TableSet) -> DataFrame:
    """The customers the migration added ('data2' side of the split)."""
    return split.origin_rows(customer_split(tables), split.MIGRATED)


def migrated_accounts_in_scope(tables: TableSet) -> DataFrame:
    """The accounts the migration added, narrowed to the product types the rules cover."""
    return scope.exclude_product(split.origin_rows(account_split(tables), split.MIGRATED))


def run_customer_extract(tables: TableSet, out: str) -> str:
    """Write the customer split, one folder per origin, overwriting."""
    return write_split(customer_split(tables), out)


def run_account_extract(tables: TableSet, out: str, scope_out: str | None = None) -> str:
    """Write the account split and, when asked, the narrowed migrated side."""
    write_split(account_split(tables), out)
    if scope_out:
        migrated = read_split_part(tables.spark, out, split.MIGRATED)
        write_dataset(scope.exclude_product(migrated), scope_out)
    return out
