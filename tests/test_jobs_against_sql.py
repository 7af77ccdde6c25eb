"""Every job over the real tables, compared with its reference SQL in DuckDB."""

import os

import pytest

from cutover.plans import followups, prechecks, queries
from cutover.plans.followup_sql import FOLLOWUP_SQL
from cutover.plans.oracle import ORACLE_SQL
from oracle_check import compare

FAST = [
    "extract_account_split", "extract_customer_split_by_upload", "customer_split_by_two_lists",
    "account_gl_refresh", "customer_country_remap", "short_name_disambiguation", "unique_id_nulling",
    "unique_id_duplicate_flag", "customer_address_merge", "account_address_clean", "common_columns",
    "code_map_conflicts", "crosswalk_chain_resolution", "duplicate_keys", "unmapped_codes", "account_class_gaps",
    "orphan_accounts", "upload_vs_baseline_overlap", "uploaded_not_landed",
]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql_on_smallest_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    assert compare(getattr(queries, name)(spark, folder), folder, ORACLE_SQL[name]) == []


@pytest.mark.parametrize("name", FAST + ["transform_customer", "transform_account", "reconcile_account"])
def test_job_matches_sql_on_tables_with_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row copy of the tables")
    assert compare(getattr(queries, name)(spark, folder), folder, ORACLE_SQL[name]) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(FOLLOWUP_SQL))
def test_followup_matches_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip("no such copy of the tables")
    job = getattr(followups, name, None) or getattr(prechecks, name)
    assert compare(job(spark, path), path, FOLLOWUP_SQL[name]) == []
