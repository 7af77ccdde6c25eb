"""Reference SQL for DuckDB of the checks before a run and the jobs after an audit.

Written from the definitions, over views named after the tables, as in ``cutover.plans.oracle``.
"""

from __future__ import annotations

from cutover.plans.oracle import (
    ACCOUNT_COMPARED,
    ACCOUNT_CONTROL_TOTALS_SQL,
    ACCOUNT_SCOPE_SQL,
    ACTUAL_ACCOUNTS_CTE,
    ACTUAL_CUSTOMERS_CTE,
    CODE_MAP_CTE,
    CROSSWALK_CHAIN_RESOLUTION_SQL,
    CUSTOMER_COMPARED,
    CUSTOMER_SCOPE_SQL,
    EXPECTED_ACCOUNTS_CTE,
    EXPECTED_CUSTOMERS_CTE,
    MIGRATED_ACCOUNT_OWNER_CHECK_SQL,
    MISSING_ACCOUNTS_SQL,
    MISSING_CUSTOMERS_SQL,
    RECONCILE_ACCOUNT_SQL,
    RECONCILE_CUSTOMER_SQL,
    UNEXPECTED_ACCOUNTS_SQL,
    UNEXPECTED_CUSTOMERS_SQL,
    exceptions_cte,
)


def _renamed(cte: str, prefix: str) -> str:
    """Exceptions of one entity under names of their own, so that a statement can hold both."""
    return cte.replace("em AS", f"{prefix}_em AS").replace("FROM em", f"FROM {prefix}_em").replace("exceptions AS", f"{prefix}_exceptions AS")


def _both_entities(actual_accounts: str, actual_customers: str) -> str:
    """Expected and actual rows and exceptions of customers and accounts."""
    accounts = EXPECTED_ACCOUNTS_CTE.replace(f"{CODE_MAP_CTE},", "")
    return (
        f"{EXPECTED_CUSTOMERS_CTE}, {accounts}, {actual_accounts}, {actual_customers},\n"
        + _renamed(exceptions_cte("expected_customers", "actual_customers", "customer_no", CUSTOMER_COMPARED), "c")
        + ",\n"
        + _renamed(exceptions_cte("expected_accounts", "actual_accounts", "cust_ac_no", ACCOUNT_COMPARED), "a")
    )


def _disposed(entity: str, legacy: str, key: str, source: str, expected: str, actual: str, core: str, exceptions: str) -> str:
    return f"""
SELECT '{entity}' AS entity, s.source_key, s.source_rows,
  CASE WHEN count(t.hit) = 0 THEN 'OUT_OF_SCOPE'
       WHEN bool_or(t.{key} IN (SELECT {key} FROM {exceptions})) THEN 'WITH_EXCEPTIONS'
       WHEN bool_or(t.{key} IN (SELECT {key} FROM {actual} WHERE {key} IS NOT NULL)) THEN 'CLEAN'
       WHEN bool_or(t.{key} IN (SELECT {key} FROM {core}) AND t.{key} IN (SELECT key_value FROM baseline_key WHERE entity = '{entity}' AND key_value IS NOT NULL))
         THEN 'PRE_EXISTING'
       WHEN bool_or(t.{key} IN (SELECT {key} FROM {core})) THEN 'UNCOMPARED'
       ELSE 'NOT_MIGRATED' END AS disposition
FROM (SELECT {key} AS source_key, count(*) AS source_rows FROM {legacy} GROUP BY 1) s
LEFT JOIN (SELECT {key}, {source} AS source_key, 1 AS hit FROM {expected}) t ON t.source_key IS NOT DISTINCT FROM s.source_key
GROUP BY s.source_key, s.source_rows"""


SOURCE_RECORD_DISPOSITION_SQL = (
    f"WITH {_both_entities(ACTUAL_ACCOUNTS_CTE, ACTUAL_CUSTOMERS_CTE)}"
    + _disposed("CUSTOMER", "legacy_customer", "customer_no", "left(ext_ref_no, length(ext_ref_no) - 6)", "expected_customers", "actual_customers", "core_customer", "c_exceptions")
    + "\nUNION ALL"
    + _disposed("ACCOUNT", "legacy_account", "cust_ac_no", "cust_ac_no", "expected_accounts", "actual_accounts", "core_account", "a_exceptions")
)

ACCOUNT_REPAIR_LOAD_SQL = f"""
WITH {EXPECTED_ACCOUNTS_CTE}, {ACTUAL_ACCOUNTS_CTE},
{exceptions_cte("expected_accounts", "actual_accounts", "cust_ac_no", ACCOUNT_COMPARED)},
e AS (SELECT DISTINCT * FROM expected_accounts),
one AS (SELECT cust_ac_no FROM e WHERE cust_ac_no IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT CASE WHEN cust_ac_no NOT IN (SELECT cust_ac_no FROM core_account) THEN 'INSERT' ELSE 'UPDATE' END AS action, e.*
FROM e WHERE cust_ac_no IN (FROM one) AND (cust_ac_no NOT IN (SELECT cust_ac_no FROM core_account)
  OR cust_ac_no IN (SELECT cust_ac_no FROM exceptions))
"""

_UPLOADED_ACCOUNTS = "actual_accounts AS (SELECT * FROM core_account WHERE cust_ac_no IN (SELECT key_value FROM upload_key WHERE entity = 'ACCOUNT'))"
_UPLOADED_CUSTOMERS = "actual_customers AS (SELECT * FROM core_customer WHERE customer_no IN (SELECT key_value FROM upload_key WHERE entity = 'CUSTOMER'))"

UPLOAD_BATCH_AUDIT_SQL = f"""
WITH {_both_entities(_UPLOADED_ACCOUNTS, _UPLOADED_CUSTOMERS)},
core AS (SELECT 'CUSTOMER' AS entity, customer_no AS k FROM core_customer UNION SELECT 'ACCOUNT', cust_ac_no FROM core_account),
wanted AS (SELECT 'CUSTOMER' AS entity, customer_no AS k FROM expected_customers UNION SELECT 'ACCOUNT', cust_ac_no FROM expected_accounts),
wrong AS (SELECT 'CUSTOMER' AS entity, customer_no AS k FROM c_exceptions UNION SELECT 'ACCOUNT', cust_ac_no FROM a_exceptions),
u AS (SELECT DISTINCT batch_id, entity, key_value AS k FROM upload_key),
o AS (SELECT u.batch_id, u.entity, core.k IS NOT NULL AS landed, wanted.k IS NOT NULL AS expected, wrong.k IS NOT NULL AS faulty
      FROM u LEFT JOIN core USING (entity, k) LEFT JOIN wanted USING (entity, k) LEFT JOIN wrong USING (entity, k))
SELECT batch_id, entity, count(*) AS uploaded_keys, count(*) FILTER (NOT landed) AS not_landed_keys,
       count(*) FILTER (landed AND NOT expected) AS unexpected_keys,
       count(*) FILTER (landed AND expected AND faulty) AS faulty_keys,
       count(*) FILTER (landed AND expected AND NOT faulty) AS clean_keys
FROM o GROUP BY batch_id, entity
"""

_SAME_NAME = "upper(trim(l.full_name, ' ')) = upper(trim(c.full_name, ' '))"

CROSSWALK_MERGE_REVIEW_SQL = f"""
SELECT DISTINCT source_customer, dest_customer, {_SAME_NAME} AS same_name,
  CASE WHEN l.unique_id_name IS NOT NULL AND l.unique_id_value IS NOT NULL AND c.unique_id_name IS NOT NULL AND c.unique_id_value IS NOT NULL
       THEN l.unique_id_name = c.unique_id_name AND l.unique_id_value = c.unique_id_value END AS same_document,
  (SELECT count(DISTINCT cust_ac_no) FROM legacy_account a WHERE a.cust_no = source_customer) AS accounts
FROM customer_xwalk JOIN legacy_customer l ON l.customer_no = source_customer JOIN core_customer c ON c.customer_no = dest_customer
WHERE dest_customer IN (SELECT key_value FROM baseline_key WHERE entity = 'CUSTOMER')
"""

MISSED_CUSTOMER_MERGES_SQL = f"""
SELECT DISTINCT l.customer_no AS legacy_no, c.customer_no AS core_no, l.unique_id_name, l.unique_id_value, {_SAME_NAME} AS same_name
FROM ({CUSTOMER_SCOPE_SQL}) l JOIN core_customer c USING (unique_id_name, unique_id_value)
WHERE c.customer_no IN (SELECT key_value FROM baseline_key WHERE entity = 'CUSTOMER')
  AND NOT EXISTS (SELECT 1 FROM customer_xwalk WHERE source_customer = l.customer_no AND dest_customer = c.customer_no)
"""

CROSSWALK_RESOLVED_REKEY_SQL = f"""
WITH r AS (SELECT * FROM ({CROSSWALK_CHAIN_RESOLUTION_SQL})),
hop AS (SELECT source_customer AS old, coalesce(dest_customer, source_customer) AS new FROM customer_xwalk)
SELECT l.customer_no AS source_customer, r.status AS resolution,
  EXISTS (SELECT 1 FROM hop WHERE old = l.customer_no AND new <> coalesce(r.final_customer, l.customer_no)) AS one_hop_differs,
  l.* REPLACE (coalesce(r.final_customer, l.customer_no) AS customer_no)
FROM legacy_customer l LEFT JOIN r ON r.source_customer = l.customer_no
"""


def _fan_out(lookup: str, inputs: str, key: str, table: str, table_key: str) -> str:
    return f"""
SELECT '{lookup}' AS lookup, {key} AS key_value, i.n AS input_rows, t.n AS lookup_rows, i.n * (t.n - 1) AS extra_rows
FROM (SELECT {key}, count(*) AS n FROM ({inputs}) GROUP BY 1) i JOIN (SELECT {table_key} AS k, count(*) AS n FROM {table} GROUP BY 1) t ON t.k = {key}
WHERE t.n > 1"""


TRANSFORM_FANOUT_CHECK_SQL = "\nUNION ALL".join(
    [
        _fan_out("CUSTOMER_REKEY", CUSTOMER_SCOPE_SQL, "customer_no", "customer_xwalk", "source_customer"),
        _fan_out("ACCOUNT_OWNER", ACCOUNT_SCOPE_SQL, "cust_no", "legacy_customer", "customer_no"),
        _fan_out("ACCOUNT_REKEY", ACCOUNT_SCOPE_SQL, "cust_no", "customer_xwalk", "source_customer"),
    ]
)

UPLOAD_LATE_ROWS_SQL = """
SELECT batch_id, f AS first_upload_at, count(*) AS rows, count(*) FILTER (uploaded_at > f + INTERVAL 1 HOUR) AS late_rows,
  (epoch_us(max(uploaded_at)) - epoch_us(f)) / 1e6 AS max_delay_seconds
FROM (SELECT *, min(uploaded_at) OVER (PARTITION BY batch_id) AS f FROM upload_key) GROUP BY batch_id, f
"""

UNEXPLAINED_KEY_CHANGES_SQL = """
WITH core AS (SELECT 'CUSTOMER' AS entity, customer_no AS key_value FROM core_customer UNION SELECT 'ACCOUNT', cust_ac_no FROM core_account),
b AS (SELECT entity, key_value FROM baseline_key WHERE key_value IS NOT NULL)
SELECT *, 'LOST' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM core)
UNION ALL
SELECT *, 'UNEXPLAINED' FROM (SELECT * FROM core WHERE key_value IS NOT NULL EXCEPT SELECT * FROM b EXCEPT SELECT entity, key_value FROM upload_key)
"""

MISNUMBERED_CUSTOMERS_SQL = f"""
WITH {EXPECTED_CUSTOMERS_CTE}, {ACTUAL_CUSTOMERS_CTE},
e AS (SELECT DISTINCT ext_ref_no, customer_no FROM expected_customers),
a AS (SELECT DISTINCT ext_ref_no, customer_no FROM actual_customers WHERE ext_ref_no IS NOT NULL)
SELECT *, (SELECT count(DISTINCT cust_ac_no) FROM core_account WHERE cust_no = customer_no) AS accounts
FROM (SELECT *, 'EXPECTED' AS side FROM (FROM e EXCEPT FROM a) UNION ALL SELECT *, 'ACTUAL' FROM (FROM a EXCEPT FROM e))
WHERE ext_ref_no IN (SELECT ext_ref_no FROM e) AND ext_ref_no IN (SELECT ext_ref_no FROM a)
"""

LEDGER_BALANCE_TRANSFER_SQL = f"""
WITH moved AS (SELECT c.ccy, l.cust_ac_no, l.acy_curr_balance AS b,
    CASE WHEN l.acy_curr_balance < 0 THEN l.dr_gl ELSE l.cr_gl END AS source_line,
    CASE WHEN l.acy_curr_balance < 0 THEN c.dr_gl ELSE c.cr_gl END AS target_line
  FROM (SELECT DISTINCT * FROM ({ACCOUNT_SCOPE_SQL})) l
  JOIN (SELECT DISTINCT cust_ac_no, ccy, dr_gl, cr_gl FROM core_account
        WHERE cust_ac_no NOT IN (SELECT key_value FROM baseline_key WHERE entity = 'ACCOUNT' AND key_value IS NOT NULL)) c USING (cust_ac_no)
  WHERE l.acy_curr_balance IS NOT NULL)
SELECT ccy, source_line, target_line, count(DISTINCT cust_ac_no) AS accounts, CAST(sum(b) AS DECIMAL(30, 2)) AS balance FROM moved GROUP BY 1, 2, 3
"""

ACCOUNT_DELTA_LOAD_SQL = f"""
WITH {EXPECTED_ACCOUNTS_CTE},
e AS (SELECT DISTINCT * FROM expected_accounts),
n AS (SELECT cust_ac_no, count(*) AS n FROM e GROUP BY 1),
t AS (SELECT DISTINCT cust_ac_no FROM legacy_account a WHERE cust_ac_no IS NOT NULL AND (checker_dt_stamp >= TIMESTAMP '2026-06-24'
  OR cust_no IN (SELECT customer_no FROM legacy_customer WHERE checker_dt_stamp >= TIMESTAMP '2026-06-24')
  OR cust_no IN (SELECT source_customer FROM customer_xwalk WHERE mapped_at >= TIMESTAMP '2026-06-24')))
SELECT 'LOAD' AS action, e.* FROM e WHERE cust_ac_no IN (FROM t) AND cust_ac_no IN (SELECT cust_ac_no FROM n WHERE n = 1)
UNION ALL BY NAME
SELECT 'WITHDRAW' AS action, cust_ac_no FROM t WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.cust_ac_no = t.cust_ac_no)
  AND cust_ac_no IN (SELECT cust_ac_no FROM core_account)
  AND cust_ac_no NOT IN (SELECT key_value FROM baseline_key WHERE entity = 'ACCOUNT' AND key_value IS NOT NULL)
"""


def _controls(entity: str, found: dict[str, str]) -> list[str]:
    return [
        f"SELECT '{entity}' AS entity, '{control}' AS control, n AS found, 0::BIGINT AS allowed, n = 0 AS passed FROM (SELECT count(*) AS n FROM ({sql}))"
        for control, sql in found.items()
    ]


def _changed(entity: str, change: str) -> str:
    return f"SELECT * FROM ({UNEXPLAINED_KEY_CHANGES_SQL}) WHERE entity = '{entity}' AND change = '{change}'"


CUTOVER_SIGNOFF_SQL = "\nUNION ALL ".join(
    _controls(
        "CUSTOMER",
        {
            "MISSING": MISSING_CUSTOMERS_SQL,
            "UNEXPECTED": UNEXPECTED_CUSTOMERS_SQL,
            "EXCEPTIONS": f"SELECT DISTINCT customer_no FROM ({RECONCILE_CUSTOMER_SQL})",
            "LOST": _changed("CUSTOMER", "LOST"),
            "UNEXPLAINED": _changed("CUSTOMER", "UNEXPLAINED"),
        },
    )
    + _controls(
        "ACCOUNT",
        {
            "MISSING": MISSING_ACCOUNTS_SQL,
            "UNEXPECTED": UNEXPECTED_ACCOUNTS_SQL,
            "EXCEPTIONS": f"SELECT DISTINCT cust_ac_no FROM ({RECONCILE_ACCOUNT_SQL})",
            "LOST": _changed("ACCOUNT", "LOST"),
            "UNEXPLAINED": _changed("ACCOUNT", "UNEXPLAINED"),
            "NO_OWNER": MIGRATED_ACCOUNT_OWNER_CHECK_SQL,
            "BALANCE_GAP": f"SELECT * FROM ({ACCOUNT_CONTROL_TOTALS_SQL}) WHERE balance_gap <> 0",
        },
    )
)

CUTOVER_PROGRESS_SQL = f"""
WITH {EXPECTED_CUSTOMERS_CTE}, {EXPECTED_ACCOUNTS_CTE.replace(f"{CODE_MAP_CTE},", "")},
k AS (SELECT 'CUSTOMER' AS entity, customer_no AS key_value FROM expected_customers WHERE customer_no IS NOT NULL
      UNION SELECT 'ACCOUNT', cust_ac_no FROM expected_accounts WHERE cust_ac_no IS NOT NULL),
f AS (SELECT entity, date_trunc('hour', min(uploaded_at)) AS hour FROM upload_key JOIN k USING (entity, key_value) GROUP BY entity, key_value),
h AS (SELECT entity, hour, count(*) AS new_keys FROM f GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(new_keys) OVER (PARTITION BY entity ORDER BY hour) AS BIGINT) AS total_keys FROM h)
SELECT r.*, n AS expected_keys, total_keys / n AS share FROM r JOIN (SELECT entity, count(*) AS n FROM k GROUP BY 1) USING (entity)
"""

_CODE_COLUMNS = {
    "BRANCH": (["local_branch", "liab_br"], ["branch_code"]),
    "COUNTRY": (["country", "nationality", "exposure_country"], ["location", "country_code"]),
    "CATEGORY": (["customer_category"], []),
    "CCY": (["limit_ccy"], ["ccy", "limit_ccy"]),
    "STATUS": ([], ["acc_status"]),
}
_SEEN = "\nUNION ALL ".join(
    f"SELECT '{domain}' AS domain, l.{column} AS src_code, c.{column} AS dst_code FROM {pairs}"
    for domain, sides in _CODE_COLUMNS.items()
    for columns, pairs in zip(sides, ["lc l JOIN cc c ON c.ext_ref_no = l.customer_no || '_data2'", "la l JOIN ca c ON c.cust_ac_no = l.cust_ac_no"])
    for column in columns
)

OBSERVED_CODE_MAP_SQL = f"""
WITH {CODE_MAP_CTE},
lc AS (SELECT DISTINCT * FROM legacy_customer), cc AS (SELECT DISTINCT * FROM core_customer), la AS (SELECT DISTINCT * FROM legacy_account),
ca AS (SELECT DISTINCT * FROM core_account WHERE cust_ac_no NOT IN (SELECT key_value FROM baseline_key WHERE entity = 'ACCOUNT' AND key_value IS NOT NULL)),
seen AS ({_SEEN}),
n AS (SELECT domain, src_code, dst_code, count(*) AS n FROM seen WHERE src_code IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY domain, src_code ORDER BY n DESC, dst_code ASC NULLS LAST) AS place,
             CAST(sum(n) OVER (PARTITION BY domain, src_code) AS BIGINT) AS observations FROM n),
g AS (SELECT r.*, CASE WHEN cm.src IS NULL THEN src_code ELSE cm.dst END AS given FROM r LEFT JOIN cm ON cm.domain = r.domain AND cm.src = src_code WHERE place = 1)
SELECT domain, src_code, dst_code, observations, n AS agreeing,
  CASE WHEN domain = 'COUNTRY' AND given = 'NGA' THEN 'NG' WHEN domain = 'COUNTRY' AND given = 'CHN' THEN 'CHS' ELSE given END AS given_code FROM g
"""

FOLLOWUP_SQL = {
    "source_record_disposition": SOURCE_RECORD_DISPOSITION_SQL,
    "account_repair_load": ACCOUNT_REPAIR_LOAD_SQL,
    "upload_batch_audit": UPLOAD_BATCH_AUDIT_SQL,
    "crosswalk_merge_review": CROSSWALK_MERGE_REVIEW_SQL,
    "missed_customer_merges": MISSED_CUSTOMER_MERGES_SQL,
    "crosswalk_resolved_rekey": CROSSWALK_RESOLVED_REKEY_SQL,
    "transform_fanout_check": TRANSFORM_FANOUT_CHECK_SQL,
    "upload_late_rows": UPLOAD_LATE_ROWS_SQL,
    "unexplained_key_changes": UNEXPLAINED_KEY_CHANGES_SQL,
    "misnumbered_customers": MISNUMBERED_CUSTOMERS_SQL,
    "ledger_balance_transfer": LEDGER_BALANCE_TRANSFER_SQL,
    "account_delta_load": ACCOUNT_DELTA_LOAD_SQL,
    "cutover_signoff": CUTOVER_SIGNOFF_SQL,
    "cutover_progress": CUTOVER_PROGRESS_SQL,
    "observed_code_map": OBSERVED_CODE_MAP_SQL,
}
