"""Reference SQL for DuckDB, stating what each job returns over the same tables.

The statements are written from the rule definitions, independently of the
Spark plans, and run over views named after the tables. They serve as the
tests' second implementation. Shared pieces (the expected tables, the actual
tables) are common table expressions composed below.

DuckDB differs from Spark in a few places, which the SQL accounts for:
``concat`` skips NULLs there, so ``||`` is used; ``regexp_replace`` needs the
``'g'`` flag to replace every match.
"""

from __future__ import annotations

# One-hop code maps: per domain and non-NULL source code, the target (a NULL
# target only applies when the source has no non-NULL one).
CODE_MAP_CTE = (
    "cm AS (SELECT domain, src_code AS src, max(dst_code) AS dst "
    "FROM code_map WHERE src_code IS NOT NULL GROUP BY domain, src_code)"
)


def _remap(col: str, domain: str) -> str:
    return (
        f"CASE WHEN EXISTS (SELECT 1 FROM cm WHERE cm.domain = '{domain}' AND cm.src = {col}) "
        f"THEN (SELECT cm.dst FROM cm WHERE cm.domain = '{domain}' AND cm.src = {col}) ELSE {col} END"
    )


def _country(col: str) -> str:
    inner = _remap(col, "COUNTRY")
    return f"CASE ({inner}) WHEN 'NGA' THEN 'NG' WHEN 'CHN' THEN 'CHS' ELSE ({inner}) END"


CUSTOMER_FLAGS = [
    "frozen", "deceased", "whereabouts_unknown", "aml_required", "individual_tax_cert_reqd",
    "consol_tax_cert_reqd", "rp_customer", "cls_participant", "unadvised", "auto_create_account",
]

# Expected customers: the thirteen customer rules in order.
EXPECTED_CUSTOMERS_CTE = f"""
{CODE_MAP_CTE},
c1 AS (SELECT * FROM legacy_customer WHERE record_stat = 'O' AND local_branch NOT IN ('111', '222')),
c2 AS (SELECT c1.* REPLACE (coalesce(x.dest_customer, c1.customer_no) AS customer_no),
              c1.customer_no || '_data2' AS ext_ref_no
       FROM c1 LEFT JOIN customer_xwalk x ON x.source_customer = c1.customer_no),
c3 AS (SELECT * REPLACE ({_country('country')} AS country, {_country('nationality')} AS nationality,
                         {_country('exposure_country')} AS exposure_country,
                         coalesce(short_name, customer_no) AS short_name) FROM c2),
dup_names AS (SELECT short_name FROM c3 GROUP BY short_name HAVING count(*) >= 2),
dup_ids AS (SELECT unique_id_name || unique_id_value AS k FROM c3
            WHERE unique_id_name || unique_id_value IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
c4 AS (SELECT * REPLACE (
    CASE WHEN short_name IN (SELECT short_name FROM dup_names)
         THEN concat_ws('_', substring(short_name, 1, 10), customer_no) ELSE short_name END AS short_name,
    {_remap('local_branch', 'BRANCH')} AS local_branch,
    {_remap('liab_br', 'BRANCH')} AS liab_br,
    CASE WHEN unique_id_name || unique_id_value IN (SELECT k FROM dup_ids) THEN NULL ELSE unique_id_name END AS unique_id_name,
    CASE WHEN unique_id_name || unique_id_value IN (SELECT k FROM dup_ids) THEN NULL ELSE unique_id_value END AS unique_id_value,
    {_remap('customer_category', 'CATEGORY')} AS customer_category,
    {_remap('limit_ccy', 'CCY')} AS limit_ccy,
    CASE WHEN liability_no IS NOT NULL THEN customer_no END AS liability_no,
    CASE WHEN fx_netting_customer IS NOT NULL THEN customer_no END AS fx_netting_customer,
    CASE WHEN elcm_customer_no IS NOT NULL THEN customer_no END AS elcm_customer_no,
    CASE WHEN introducer IS NOT NULL THEN customer_no END AS introducer,
    CASE WHEN address_line2 IS NULL THEN '-' || address_line3
         ELSE substring(concat_ws('-', address_line2, address_line3), 1, 105) END AS address_line2,
    CAST(NULL AS VARCHAR) AS address_line3, CAST(NULL AS VARCHAR) AS auto_cust_ac_no, CAST(NULL AS VARCHAR) AS rm_id,
    CAST(NULL AS VARCHAR) AS group_code, CAST(NULL AS VARCHAR) AS charge_group, CAST(NULL AS VARCHAR) AS tax_group
  ) FROM c3),
expected_customers AS (SELECT * REPLACE (
    {", ".join(f"coalesce({f}, 'N') AS {f}" for f in CUSTOMER_FLAGS)},
    coalesce(cls_ccy_allowed, 'D') AS cls_ccy_allowed, coalesce(language, 'ENG') AS language,
    coalesce(limit_ccy, 'NGN') AS limit_ccy, coalesce(nationality, 'NG') AS nationality,
    coalesce(country, 'NG') AS country, coalesce(exposure_country, 'NG') AS exposure_country
  ) FROM c4)
"""

# Expected accounts: the twelve account rules in order.
EXPECTED_ACCOUNTS_CTE = f"""
{CODE_MAP_CTE},
cls AS (SELECT DISTINCT src_class, customer_type, dst_class FROM class_map),
acl AS (SELECT DISTINCT account_class, ac_class_type FROM account_class),
gl AS (SELECT DISTINCT account_class, acc_status, dr_gl, cr_gl FROM status_gl),
a1 AS (SELECT a.*, c.customer_type AS owner_type FROM legacy_account a
       LEFT JOIN legacy_customer c ON c.customer_no = a.cust_no
       WHERE a.account_type <> 'Y' AND a.record_stat = 'O' AND a.branch_code NOT IN ('111', '222')),
a2 AS (SELECT a1.* REPLACE (cls.dst_class AS account_class) FROM a1
       LEFT JOIN cls ON cls.src_class = a1.account_class AND cls.customer_type = a1.owner_type),
a3 AS (SELECT a2.* REPLACE (acl.ac_class_type AS account_type) FROM a2
       LEFT JOIN acl ON acl.account_class = a2.account_class),
a4 AS (SELECT * REPLACE ({_remap('branch_code', 'BRANCH')} AS branch_code,
                         {_country('location')} AS location, {_country('country_code')} AS country_code,
                         {_remap('ccy', 'CCY')} AS ccy, {_remap('limit_ccy', 'CCY')} AS limit_ccy,
                         {_remap('acc_status', 'STATUS')} AS acc_status) FROM a3),
a5 AS (SELECT a4.* REPLACE (gl.dr_gl AS dr_gl, gl.cr_gl AS cr_gl) FROM a4
       LEFT JOIN gl ON gl.account_class = a4.account_class AND gl.acc_status = a4.acc_status),
a6 AS (SELECT a5.* REPLACE (coalesce(x.dest_customer, a5.cust_no) AS cust_no,
                            CAST(NULL AS VARCHAR) AS atm, CAST(NULL AS VARCHAR) AS atm_facility,
                            regexp_replace(address1, '[<>~;^]', '', 'g') AS address1,
                            regexp_replace(address2, '[<>~;^]', '', 'g') AS address2,
                            regexp_replace(address3, '[<>~;^]', '', 'g') AS address3,
                            regexp_replace(address4, '[<>~;^]', '', 'g') AS address4,
                            coalesce(clearing_ac_no, cust_ac_no) AS clearing_ac_no)
       FROM a5 LEFT JOIN customer_xwalk x ON x.source_customer = a5.cust_no),
expected_accounts AS (SELECT * EXCLUDE (owner_type) FROM a6)
"""

ACCOUNT_SPLIT_SQL = """
SELECT c.*, CASE WHEN c.cust_ac_no IN (SELECT key_value FROM baseline_key WHERE entity = 'ACCOUNT')
                 THEN 'data1' ELSE 'data2' END AS origin
FROM core_account c
"""

CUSTOMER_SPLIT_SQL = """
SELECT c.* EXCLUDE (ext_ref_no), c.ext_ref_no,
       CASE WHEN c.customer_no IN (SELECT key_value FROM baseline_key WHERE entity = 'CUSTOMER')
            THEN 'data1' ELSE 'data2' END AS origin
FROM core_customer c
"""

ACCOUNT_SPLIT_BY_UPLOAD_SQL = """
SELECT c.*, CASE WHEN c.cust_ac_no IN (SELECT key_value FROM upload_key WHERE entity = 'ACCOUNT')
                 THEN 'data2' ELSE 'data1' END AS origin
FROM core_account c
"""

CUSTOMER_SPLIT_BY_UPLOAD_SQL = """
SELECT c.* EXCLUDE (ext_ref_no), c.ext_ref_no,
       CASE WHEN c.customer_no IN (SELECT key_value FROM upload_key WHERE entity = 'CUSTOMER')
            THEN 'data2' ELSE 'data1' END AS origin
FROM core_customer c
"""

# Actual (migrated) rows of each entity.
ACTUAL_ACCOUNTS_CTE = """
actual_accounts AS (SELECT * FROM core_account
  WHERE (cust_ac_no IS NULL OR cust_ac_no NOT IN (SELECT key_value FROM baseline_key
                                                  WHERE entity = 'ACCOUNT' AND key_value IS NOT NULL))
    AND account_type <> 'Y')
"""

ACTUAL_CUSTOMERS_CTE = """
actual_customers AS (SELECT * EXCLUDE (ext_ref_no), ext_ref_no FROM core_customer
  WHERE customer_no IS NULL OR customer_no NOT IN (SELECT key_value FROM baseline_key
                                                   WHERE entity = 'CUSTOMER' AND key_value IS NOT NULL))
"""

ACCOUNT_COMPARED = [
    "cust_no", "account_type", "record_stat", "auth_stat", "branch_code", "account_class", "acc_status", "ccy",
    "limit_ccy", "location", "country_code", "ac_desc", "address1", "address2", "address3", "address4", "dr_gl",
    "cr_gl", "atm", "atm_facility", "clearing_ac_no", "cheque_book_facility", "ac_open_date", "acy_curr_balance",
]

CUSTOMER_COMPARED = [
    "customer_type", "record_stat", "auth_stat", "local_branch", "liab_br", "country", "nationality",
    "exposure_country", "short_name", "full_name", "unique_id_name", "unique_id_value", "customer_category",
    "limit_ccy", "liability_no", "fx_netting_customer", "elcm_customer_no", "introducer", "address_line1",
    "address_line2", "address_line3", "auto_cust_ac_no", "rm_id", "group_code", "charge_group", "tax_group",
    "frozen", "deceased", "whereabouts_unknown", "aml_required", "individual_tax_cert_reqd",
    "consol_tax_cert_reqd", "rp_customer", "cls_participant", "unadvised", "auto_create_account",
    "cls_ccy_allowed", "language", "ext_ref_no",
]


def exceptions_cte(e: str, a: str, k: str, columns: list[str]) -> str:
    """Per column: distinct (k, c) of migrated E rows minus A's pairs, paired with every A row."""
    parts = []
    for c in columns:
        parts.append(
            f"SELECT x.{k}, '{c}' AS column_name, CAST(x.v AS VARCHAR) AS expected_value, "
            f"CAST(r.{c} AS VARCHAR) AS actual_value FROM "
            f"(SELECT {k}, {c} AS v FROM em EXCEPT SELECT {k}, {c} FROM {a}) x JOIN {a} r ON r.{k} = x.{k}"
        )
    union = "\n  UNION ALL ".join(parts)
    return (
        f"em AS (SELECT * FROM {e} WHERE {k} IN (SELECT {k} FROM {a})),\n"
        f"exceptions AS ({union})"
    )


def _counts_sql(e: str, a: str, k: str, table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'CORRECTLY_MIGRATED' AS area, (SELECT count(*) FROM {e} WHERE {k} IN (SELECT {k} FROM {a})) AS count
UNION ALL SELECT '{table}', 'IN_SCOPE_NOT_MIGRATED', (SELECT count(*) FROM (SELECT {k} FROM {e} EXCEPT SELECT {k} FROM {a}))
UNION ALL SELECT '{table}', 'MIGRATED_NOT_IN_SCOPE', (SELECT count(*) FROM (SELECT {k} FROM {a} EXCEPT SELECT {k} FROM {e}))
UNION ALL SELECT '{table}', 'ACTUAL_ROWS', (SELECT count(*) FROM {a})
UNION ALL SELECT '{table}', 'EXPECTED_ROWS', (SELECT count(*) FROM {e})
"""


def _report_sql(k: str) -> str:
    return (
        f"SELECT {k}, column_name, expected_value, actual_value FROM exceptions UNION ALL "
        f"SELECT 'NO EXCEPTIONS', 'NO EXCEPTIONS', 'NO EXCEPTIONS', 'NO EXCEPTIONS' "
        f"WHERE NOT EXISTS (SELECT 1 FROM exceptions)"
    )


def _sample_sql(k: str) -> str:
    return (
        f"SELECT {k}, column_name, expected_value, actual_value FROM (SELECT *, row_number() OVER ("
        f"PARTITION BY column_name ORDER BY {k} ASC NULLS FIRST, expected_value ASC NULLS FIRST, "
        f"actual_value ASC NULLS FIRST) AS rn FROM exceptions) WHERE rn <= 100"
    )


def _summary_sql(k: str) -> str:
    return f"SELECT column_name, count(*) AS count FROM ({_report_sql(k)}) GROUP BY column_name"


_ACC = f"WITH {EXPECTED_ACCOUNTS_CTE},\n{ACTUAL_ACCOUNTS_CTE}"
_ACC_EX = f"{_ACC},\n{exceptions_cte('expected_accounts', 'actual_accounts', 'cust_ac_no', ACCOUNT_COMPARED)}\n"
_CUS = f"WITH {EXPECTED_CUSTOMERS_CTE},\n{ACTUAL_CUSTOMERS_CTE}"
_CUS_EX = f"{_CUS},\n{exceptions_cte('expected_customers', 'actual_customers', 'customer_no', CUSTOMER_COMPARED)}\n"

TRANSFORM_CUSTOMER_SQL = f"WITH {EXPECTED_CUSTOMERS_CTE} SELECT * FROM expected_customers"
TRANSFORM_ACCOUNT_SQL = f"WITH {EXPECTED_ACCOUNTS_CTE} SELECT * FROM expected_accounts"
EXTRACT_ACCOUNT_SCOPE_SQL = f"WITH {ACTUAL_ACCOUNTS_CTE} SELECT * FROM actual_accounts"

RECONCILE_ACCOUNT_SQL = f"{_ACC_EX} SELECT * FROM exceptions"
RECONCILE_CUSTOMER_SQL = f"{_CUS_EX} SELECT * FROM exceptions"
ACCOUNT_EXCEPTION_REPORT_SQL = f"{_ACC_EX} {_report_sql('cust_ac_no')}"
CUSTOMER_EXCEPTION_REPORT_SQL = f"{_CUS_EX} {_report_sql('customer_no')}"
ACCOUNT_EXCEPTION_SAMPLE_SQL = f"{_ACC_EX} {_sample_sql('cust_ac_no')}"
CUSTOMER_EXCEPTION_SAMPLE_SQL = f"{_CUS_EX} {_sample_sql('customer_no')}"
ACCOUNT_EXCEPTION_SUMMARY_SQL = f"{_ACC_EX} {_summary_sql('cust_ac_no')}"
CUSTOMER_EXCEPTION_SUMMARY_SQL = f"{_CUS_EX} {_summary_sql('customer_no')}"
MIGRATION_AUDIT_ACCOUNT_SQL = f"{_ACC_EX} SELECT column_name, count(*) AS exceptions FROM exceptions GROUP BY column_name"
MIGRATION_AUDIT_CUSTOMER_SQL = f"{_CUS_EX} SELECT column_name, count(*) AS exceptions FROM exceptions GROUP BY column_name"

MISSING_ACCOUNTS_SQL = f"{_ACC} SELECT cust_ac_no FROM expected_accounts EXCEPT SELECT cust_ac_no FROM actual_accounts"
UNEXPECTED_ACCOUNTS_SQL = f"{_ACC} SELECT cust_ac_no FROM actual_accounts EXCEPT SELECT cust_ac_no FROM expected_accounts"
MIGRATED_ACCOUNTS_SQL = (
    f"{_ACC} SELECT * FROM expected_accounts WHERE cust_ac_no IN (SELECT cust_ac_no FROM actual_accounts)"
)
ACCOUNT_COMPLETENESS_COUNTS_SQL = f"{_ACC} {_counts_sql('expected_accounts', 'actual_accounts', 'cust_ac_no', 'core_account')}"
APPROX_COMPLETENESS_COUNTS_SQL = (
    f"{_ACC} SELECT table_name, area, CAST(count AS DOUBLE) AS count FROM "
    f"({_counts_sql('expected_accounts', 'actual_accounts', 'cust_ac_no', 'core_account')})"
)
MISSING_CUSTOMERS_SQL = f"{_CUS} SELECT customer_no FROM expected_customers EXCEPT SELECT customer_no FROM actual_customers"
UNEXPECTED_CUSTOMERS_SQL = f"{_CUS} SELECT customer_no FROM actual_customers EXCEPT SELECT customer_no FROM expected_customers"
MIGRATED_CUSTOMERS_SQL = (
    f"{_CUS} SELECT * FROM expected_customers WHERE customer_no IN (SELECT customer_no FROM actual_customers)"
)
CUSTOMER_COMPLETENESS_COUNTS_SQL = (
    f"{_CUS} {_counts_sql('expected_customers', 'actual_customers', 'customer_no', 'core_customer')}"
)

REPORT_CATALOG_PUBLISH_SQL = f"""{_ACC_EX},
ex_sample AS ({_sample_sql('cust_ac_no')}),
ex_summary AS ({_summary_sql('cust_ac_no')})
SELECT 'core_account_in_scope_not_migrated' AS table_name,
       (SELECT count(*) FROM (SELECT cust_ac_no FROM expected_accounts EXCEPT SELECT cust_ac_no FROM actual_accounts)) AS rows
UNION ALL SELECT 'core_account_migrated_not_in_scope',
       (SELECT count(*) FROM (SELECT cust_ac_no FROM actual_accounts EXCEPT SELECT cust_ac_no FROM expected_accounts))
UNION ALL SELECT 'core_account_completeness_counts', 5
UNION ALL SELECT 'core_account_sample', (SELECT count(*) FROM ex_sample)
UNION ALL SELECT 'core_account_grouped', (SELECT count(*) FROM ex_summary)
"""

EXCEPTION_SHARE_BY_BRANCH_SQL = f"""{_ACC_EX},
key_branch AS (SELECT DISTINCT cust_ac_no, branch_code FROM actual_accounts WHERE cust_ac_no IS NOT NULL),
migrated AS (SELECT * FROM key_branch WHERE cust_ac_no IN (SELECT cust_ac_no FROM expected_accounts)),
per_branch AS (SELECT branch_code, count(*) AS migrated_accounts FROM migrated GROUP BY branch_code),
hits AS (SELECT b.branch_code, x.column_name, count(DISTINCT x.cust_ac_no) AS accounts
         FROM (SELECT DISTINCT cust_ac_no, column_name FROM exceptions) x JOIN key_branch b USING (cust_ac_no)
         GROUP BY b.branch_code, x.column_name)
SELECT h.branch_code, h.column_name, h.accounts, p.migrated_accounts,
       CAST(h.accounts AS DOUBLE) / p.migrated_accounts AS share
FROM hits h JOIN per_branch p ON h.branch_code IS NOT DISTINCT FROM p.branch_code
"""

ACCOUNT_CONTROL_TOTALS_SQL = f"""{_ACC},
e AS (SELECT ccy, count(*) AS n, sum(acy_curr_balance) AS b FROM expected_accounts GROUP BY ccy),
a AS (SELECT ccy, count(*) AS n, sum(acy_curr_balance) AS b FROM actual_accounts GROUP BY ccy),
k AS (SELECT ccy FROM e UNION SELECT ccy FROM a)
SELECT k.ccy, coalesce(e.n, 0) AS expected_accounts, coalesce(a.n, 0) AS actual_accounts,
       CAST(e.b AS DECIMAL(30, 2)) AS expected_balance, CAST(a.b AS DECIMAL(30, 2)) AS actual_balance,
       CAST(coalesce(a.b, 0) - coalesce(e.b, 0) AS DECIMAL(31, 2)) AS balance_gap
FROM k LEFT JOIN e ON e.ccy IS NOT DISTINCT FROM k.ccy LEFT JOIN a ON a.ccy IS NOT DISTINCT FROM k.ccy
"""

GL_MAPPING_GAPS_SQL = (
    f"WITH {EXPECTED_ACCOUNTS_CTE} SELECT account_class, acc_status, count(*) AS rows "
    f"FROM expected_accounts WHERE dr_gl IS NULL GROUP BY account_class, acc_status"
)
MIGRATED_ACCOUNT_OWNER_CHECK_SQL = (
    f"WITH {EXPECTED_ACCOUNTS_CTE} SELECT cust_ac_no, cust_no FROM expected_accounts e "
    f"WHERE NOT EXISTS (SELECT 1 FROM core_customer c WHERE c.customer_no = e.cust_no)"
)
CUSTOMER_KEY_COLLISIONS_SQL = (
    f"WITH {EXPECTED_CUSTOMERS_CTE} SELECT customer_no, ext_ref_no FROM expected_customers "
    f"WHERE customer_no IN (SELECT key_value FROM baseline_key WHERE entity = 'CUSTOMER')"
)
ACCOUNT_CONSTANT_FILL_SQL = (
    f"WITH {EXPECTED_ACCOUNTS_CTE} SELECT * REPLACE ('0' AS atm, '0' AS atm_facility) FROM expected_accounts"
)

CUSTOMER_SCOPE_SQL = "SELECT * FROM legacy_customer WHERE record_stat = 'O' AND local_branch NOT IN ('111', '222')"
ACCOUNT_SCOPE_SQL = (
    "SELECT * FROM legacy_account WHERE account_type <> 'Y' AND record_stat = 'O' "
    "AND branch_code NOT IN ('111', '222')"
)

CUSTOMER_SPLIT_BY_TWO_LISTS_SQL = """
SELECT c.* EXCLUDE (ext_ref_no), c.ext_ref_no,
  coalesce(c.customer_no IN (SELECT key_value FROM baseline_key WHERE entity = 'CUSTOMER' AND key_value IS NOT NULL), false) AS in_baseline,
  coalesce(c.customer_no IN (SELECT dest_customer FROM customer_xwalk WHERE dest_customer IS NOT NULL), false) AS in_crosswalk
FROM core_customer c
"""

ENRICHED_ACCOUNTS_CTE = """
enriched AS (SELECT a.*, c.customer_type FROM legacy_account a LEFT JOIN legacy_customer c ON c.customer_no = a.cust_no),
class_remapped AS (SELECT e.* REPLACE (m.dst_class AS account_class) FROM enriched e
  LEFT JOIN (SELECT DISTINCT src_class, customer_type, dst_class FROM class_map) m
  ON m.src_class = e.account_class AND m.customer_type = e.customer_type)
"""

ACCOUNT_CUSTOMER_TYPE_ENRICH_SQL = f"WITH {ENRICHED_ACCOUNTS_CTE} SELECT * FROM enriched"
ACCOUNT_CLASS_REMAP_SQL = f"WITH {ENRICHED_ACCOUNTS_CTE} SELECT * FROM class_remapped"
ACCOUNT_TYPE_FROM_CLASS_SQL = (
    f"WITH {ENRICHED_ACCOUNTS_CTE} SELECT r.* REPLACE (t.ac_class_type AS account_type) FROM class_remapped r "
    f"LEFT JOIN (SELECT DISTINCT account_class, ac_class_type FROM account_class) t ON t.account_class = r.account_class"
)
ACCOUNT_GL_REFRESH_SQL = f"""WITH {CODE_MAP_CTE}, {ENRICHED_ACCOUNTS_CTE},
st AS (SELECT * REPLACE ({_remap('acc_status', 'STATUS')} AS acc_status) FROM class_remapped)
SELECT st.* REPLACE (g.dr_gl AS dr_gl, g.cr_gl AS cr_gl) FROM st
LEFT JOIN (SELECT DISTINCT account_class, acc_status, dr_gl, cr_gl FROM status_gl) g
  ON g.account_class = st.account_class AND g.acc_status = st.acc_status
"""

CUSTOMER_REKEY_SQL = """
SELECT c.* REPLACE (coalesce(x.dest_customer, c.customer_no) AS customer_no)
FROM legacy_customer c LEFT JOIN customer_xwalk x ON x.source_customer = c.customer_no
"""
ACCOUNT_OWNER_REKEY_SQL = """
SELECT a.* REPLACE (coalesce(x.dest_customer, a.cust_no) AS cust_no)
FROM legacy_account a LEFT JOIN customer_xwalk x ON x.source_customer = a.cust_no
"""
CUSTOMER_REFERENCE_REPOINT_SQL = f"""WITH r AS ({CUSTOMER_REKEY_SQL})
SELECT * REPLACE (CASE WHEN liability_no IS NOT NULL THEN customer_no END AS liability_no,
                  CASE WHEN fx_netting_customer IS NOT NULL THEN customer_no END AS fx_netting_customer,
                  CASE WHEN elcm_customer_no IS NOT NULL THEN customer_no END AS elcm_customer_no,
                  CASE WHEN introducer IS NOT NULL THEN customer_no END AS introducer) FROM r
"""

CUSTOMER_BRANCH_REMAP_SQL = (
    f"WITH {CODE_MAP_CTE} SELECT * REPLACE ({_remap('local_branch', 'BRANCH')} AS local_branch, "
    f"{_remap('liab_br', 'BRANCH')} AS liab_br) FROM legacy_customer"
)
CUSTOMER_COUNTRY_REMAP_SQL = (
    f"WITH {CODE_MAP_CTE} SELECT * REPLACE ({_country('country')} AS country, {_country('nationality')} AS nationality, "
    f"{_country('exposure_country')} AS exposure_country) FROM legacy_customer"
)
ACCOUNT_LOCATION_REMAP_SQL = (
    f"WITH {CODE_MAP_CTE} SELECT * REPLACE ({_country('location')} AS location, "
    f"{_country('country_code')} AS country_code) FROM legacy_account"
)
CUSTOMER_CATEGORY_REMAP_SQL = (
    f"WITH {CODE_MAP_CTE} SELECT * REPLACE ({_remap('customer_category', 'CATEGORY')} AS customer_category) "
    f"FROM legacy_customer"
)
CUSTOMER_LIMIT_CCY_REMAP_SQL = (
    f"WITH {CODE_MAP_CTE} SELECT * REPLACE ({_remap('limit_ccy', 'CCY')} AS limit_ccy) FROM legacy_customer"
)
ACCOUNT_CURRENCY_REMAP_SQL = (
    f"WITH {CODE_MAP_CTE} SELECT * REPLACE ({_remap('ccy', 'CCY')} AS ccy, {_remap('limit_ccy', 'CCY')} AS limit_ccy) "
    f"FROM legacy_account"
)
ACCOUNT_STATUS_REMAP_SQL = (
    f"WITH {CODE_MAP_CTE} SELECT * REPLACE ({_remap('acc_status', 'STATUS')} AS acc_status) FROM legacy_account"
)

SHORT_NAME_DISAMBIGUATION_SQL = f"""WITH s AS (SELECT * REPLACE (coalesce(short_name, customer_no) AS short_name) FROM ({CUSTOMER_SCOPE_SQL})),
d AS (SELECT short_name FROM s GROUP BY short_name HAVING count(*) >= 2)
SELECT * REPLACE (CASE WHEN short_name IN (SELECT short_name FROM d)
                       THEN concat_ws('_', substring(short_name, 1, 10), customer_no) ELSE short_name END AS short_name) FROM s
"""
DUPLICATE_SHORT_NAMES_SQL = (
    f"SELECT short_name, count(*) AS rows FROM ({CUSTOMER_SCOPE_SQL}) GROUP BY short_name HAVING count(*) > 1"
)
DUPLICATE_UNIQUE_IDS_SQL = (
    f"SELECT unique_id_name || unique_id_value AS id_key, count(*) AS rows FROM ({CUSTOMER_SCOPE_SQL}) "
    f"WHERE unique_id_name || unique_id_value IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
)
UNIQUE_ID_NULLING_SQL = f"""WITH s AS ({CUSTOMER_SCOPE_SQL}),
d AS (SELECT unique_id_name || unique_id_value AS k FROM s WHERE k IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT * REPLACE (
  CASE WHEN unique_id_name || unique_id_value IN (SELECT k FROM d) THEN NULL ELSE unique_id_name END AS unique_id_name,
  CASE WHEN unique_id_name || unique_id_value IN (SELECT k FROM d) THEN NULL ELSE unique_id_value END AS unique_id_value)
FROM s
"""
UNIQUE_ID_DUPLICATE_FLAG_SQL = f"""WITH s AS ({CUSTOMER_SCOPE_SQL}),
d AS (SELECT unique_id_name || '_' || unique_id_value AS k FROM s WHERE k IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT *, CASE WHEN unique_id_name || '_' || unique_id_value IN (SELECT k FROM d) THEN 'YES' ELSE 'NO' END AS duplicate_id_flag
FROM s
"""

CUSTOMER_ADDRESS_MERGE_SQL = """
SELECT * REPLACE (CASE WHEN address_line2 IS NULL THEN '-' || address_line3
                       ELSE substring(concat_ws('-', address_line2, address_line3), 1, 105) END AS address_line2)
FROM legacy_customer
"""
ACCOUNT_ADDRESS_CLEAN_SQL = """
SELECT * REPLACE (regexp_replace(address1, '[<>~;^]', '', 'g') AS address1,
                  regexp_replace(address2, '[<>~;^]', '', 'g') AS address2,
                  regexp_replace(address3, '[<>~;^]', '', 'g') AS address3,
                  regexp_replace(address4, '[<>~;^]', '', 'g') AS address4)
FROM legacy_account
"""
CUSTOMER_FIELD_BLANKING_SQL = """
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS address_line3, CAST(NULL AS VARCHAR) AS auto_cust_ac_no,
                  CAST(NULL AS VARCHAR) AS rm_id, CAST(NULL AS VARCHAR) AS group_code,
                  CAST(NULL AS VARCHAR) AS charge_group, CAST(NULL AS VARCHAR) AS tax_group)
FROM legacy_customer
"""
CUSTOMER_DEFAULTS_SQL = f"""
SELECT * REPLACE ({", ".join(f"coalesce({f}, 'N') AS {f}" for f in CUSTOMER_FLAGS)},
    coalesce(cls_ccy_allowed, 'D') AS cls_ccy_allowed, coalesce(language, 'ENG') AS language,
    coalesce(limit_ccy, 'NGN') AS limit_ccy, coalesce(nationality, 'NG') AS nationality,
    coalesce(country, 'NG') AS country, coalesce(exposure_country, 'NG') AS exposure_country)
FROM legacy_customer
"""
ACCOUNT_CLEARING_BACKFILL_SQL = (
    "SELECT * REPLACE (coalesce(clearing_ac_no, cust_ac_no) AS clearing_ac_no) FROM legacy_account"
)
ACCOUNT_DEFAULTS_SQL = """
SELECT * REPLACE (coalesce(ccy, 'NGN') AS ccy, coalesce(limit_ccy, 'NGN') AS limit_ccy,
                  coalesce(location, 'NG') AS location, coalesce(country_code, 'NG') AS country_code,
                  coalesce(cheque_book_facility, 'N') AS cheque_book_facility)
FROM legacy_account
"""
EXTERNAL_REFERENCE_TAG_SQL = f"SELECT *, customer_no || '_data2' AS ext_ref_no FROM ({CUSTOMER_SCOPE_SQL})"

COMMON_COLUMNS_SQL = """
SELECT l.column_name, CAST(l.ordinal_position AS INTEGER) AS position
FROM information_schema.columns l
WHERE l.table_name = 'legacy_customer'
  AND l.column_name IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'core_customer')
"""

CODE_MAP_CONFLICTS_SQL = """
SELECT domain, src_code, count(DISTINCT dst_code) + max(CASE WHEN dst_code IS NULL THEN 1 ELSE 0 END) AS targets,
       count(*) AS rows
FROM code_map WHERE src_code IS NOT NULL GROUP BY domain, src_code
HAVING count(DISTINCT dst_code) + max(CASE WHEN dst_code IS NULL THEN 1 ELSE 0 END) >= 2
"""
CROSSWALK_CONFLICTS_SQL = """
SELECT source_customer, count(DISTINCT dest_customer) + max(CASE WHEN dest_customer IS NULL THEN 1 ELSE 0 END) AS targets,
       count(*) AS rows
FROM customer_xwalk WHERE source_customer IS NOT NULL GROUP BY source_customer
HAVING count(DISTINCT dest_customer) + max(CASE WHEN dest_customer IS NULL THEN 1 ELSE 0 END) >= 2
"""
CROSSWALK_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE
links AS (SELECT DISTINCT source_customer AS s, dest_customer AS d FROM customer_xwalk
          WHERE source_customer IS NOT NULL AND dest_customer IS NOT NULL),
deg AS (SELECT s, count(*) AS n, max(d) AS nxt FROM links GROUP BY s),
starts AS (SELECT DISTINCT source_customer AS st FROM customer_xwalk WHERE source_customer IS NOT NULL),
walk(st, cur, hops, visited) AS (
  SELECT st, st, 0, [st] FROM starts
  UNION ALL
  SELECT w.st, g.nxt, w.hops + 1, list_append(w.visited, g.nxt)
  FROM walk w JOIN deg g ON g.s = w.cur
  WHERE g.n = 1 AND NOT list_contains(w.visited, g.nxt)),
last AS (SELECT w.st, w.cur, w.hops, g.n,
                row_number() OVER (PARTITION BY w.st ORDER BY w.hops DESC) AS rn
         FROM walk w LEFT JOIN deg g ON g.s = w.cur)
SELECT st AS source_customer, CASE WHEN n IS NULL THEN cur END AS final_customer, CAST(hops AS INTEGER) AS hops,
       CASE WHEN n IS NULL THEN 'RESOLVED' WHEN n >= 2 THEN 'CONFLICT' ELSE 'CYCLE' END AS status
FROM last WHERE rn = 1
"""


def _dup_keys(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS key_value, sum(n) AS rows, count(*) AS variants FROM "
        f"(SELECT *, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL) "
        f"GROUP BY {key} HAVING sum(n) >= 2"
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(
    [
        _dup_keys("legacy_customer", "customer_no"),
        _dup_keys("legacy_account", "cust_ac_no"),
        _dup_keys("core_customer", "customer_no"),
        _dup_keys("core_account", "cust_ac_no"),
    ]
)


def _unmapped(table: str, column: str, domain: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS code, count(*) AS rows "
        f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT src_code FROM code_map WHERE domain = '{domain}' AND src_code IS NOT NULL) GROUP BY {column}"
    )


UNMAPPED_CODES_SQL = "\nUNION ALL ".join(
    _unmapped(t, c, d)
    for t, c, d in [
        ("legacy_customer", "local_branch", "BRANCH"),
        ("legacy_customer", "liab_br", "BRANCH"),
        ("legacy_account", "branch_code", "BRANCH"),
        ("legacy_customer", "country", "COUNTRY"),
        ("legacy_customer", "nationality", "COUNTRY"),
        ("legacy_customer", "exposure_country", "COUNTRY"),
        ("legacy_account", "location", "COUNTRY"),
        ("legacy_account", "country_code", "COUNTRY"),
        ("legacy_customer", "customer_category", "CATEGORY"),
        ("legacy_customer", "limit_ccy", "CCY"),
        ("legacy_account", "ccy", "CCY"),
        ("legacy_account", "limit_ccy", "CCY"),
        ("legacy_account", "acc_status", "STATUS"),
    ]
)

ACCOUNT_CLASS_GAPS_SQL = f"""
SELECT e.account_class, e.customer_type, count(*) AS rows
FROM (SELECT a.*, c.customer_type FROM ({ACCOUNT_SCOPE_SQL}) a
      LEFT JOIN legacy_customer c ON c.customer_no = a.cust_no) e
WHERE NOT EXISTS (SELECT 1 FROM class_map m WHERE m.src_class = e.account_class AND m.customer_type = e.customer_type)
GROUP BY e.account_class, e.customer_type
"""
ORPHAN_ACCOUNTS_SQL = """
SELECT cust_ac_no, cust_no, record_stat FROM legacy_account a
WHERE NOT EXISTS (SELECT 1 FROM legacy_customer c WHERE c.customer_no = a.cust_no)
"""
UPLOAD_VS_BASELINE_OVERLAP_SQL = """
SELECT u.entity, u.key_value, count(DISTINCT u.batch_id) AS batches, min(u.uploaded_at) AS first_uploaded_at
FROM upload_key u
WHERE u.key_value IS NOT NULL
  AND EXISTS (SELECT 1 FROM baseline_key b WHERE b.entity = u.entity AND b.key_value = u.key_value)
GROUP BY u.entity, u.key_value
"""
TARGET_KEYS_CTE = """
target_keys AS (SELECT 'CUSTOMER' AS entity, customer_no AS key_value FROM core_customer
                UNION SELECT 'ACCOUNT', cust_ac_no FROM core_account)
"""
UPLOADED_NOT_LANDED_SQL = f"""WITH {TARGET_KEYS_CTE}
SELECT u.entity, u.key_value, count(DISTINCT u.batch_id) AS batches, max(u.uploaded_at) AS last_uploaded_at
FROM upload_key u
WHERE u.key_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM target_keys t WHERE t.entity = u.entity AND t.key_value = u.key_value)
GROUP BY u.entity, u.key_value
"""
UPLOAD_BATCH_LANDING_SQL = f"""WITH {TARGET_KEYS_CTE}
SELECT u.batch_id, u.entity, count(DISTINCT u.key_value) AS uploaded_keys,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM target_keys t WHERE t.entity = u.entity AND t.key_value = u.key_value)
                           THEN u.key_value END) AS landed_keys,
       min(u.uploaded_at) AS first_upload_at, max(u.uploaded_at) AS last_upload_at
FROM upload_key u GROUP BY u.batch_id, u.entity
"""
UPLOADED_ACCOUNTS_STREAM_SQL = """
SELECT * FROM core_account WHERE cust_ac_no IN (SELECT key_value FROM upload_key WHERE entity = 'ACCOUNT')
"""

CUSTOMER_EXCEPTION_SHARE_BY_BRANCH_SQL = f"""{_CUS_EX},
key_branch AS (SELECT DISTINCT customer_no, local_branch FROM actual_customers WHERE customer_no IS NOT NULL),
migrated AS (SELECT * FROM key_branch WHERE customer_no IN (SELECT customer_no FROM expected_customers)),
per_branch AS (SELECT local_branch, count(*) AS migrated_customers FROM migrated GROUP BY local_branch),
hits AS (SELECT b.local_branch, x.column_name, count(DISTINCT x.customer_no) AS customers
         FROM (SELECT DISTINCT customer_no, column_name FROM exceptions) x JOIN key_branch b USING (customer_no)
         GROUP BY b.local_branch, x.column_name)
SELECT h.local_branch, h.column_name, h.customers, p.migrated_customers,
       CAST(h.customers AS DOUBLE) / p.migrated_customers AS share
FROM hits h JOIN per_branch p ON h.local_branch IS NOT DISTINCT FROM p.local_branch
"""

OWNER_CONCENTRATION_SQL = """
WITH per_owner AS (
  SELECT 'legacy_account' AS table_name, cust_no, count(*) AS accounts FROM legacy_account GROUP BY cust_no
  UNION ALL SELECT 'core_account', cust_no, count(*) FROM core_account GROUP BY cust_no),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY accounts DESC, cust_no ASC NULLS FIRST) AS rank,
                  sum(accounts) OVER (PARTITION BY table_name) AS total FROM per_owner)
SELECT table_name, cust_no, accounts, CAST(accounts AS DOUBLE) / total AS share, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
"""

ACCOUNT_EXCEPTION_PATTERNS_SQL = (
    f"{_ACC_EX} SELECT column_name, expected_value, actual_value, count(DISTINCT cust_ac_no) AS keys, count(*) AS rows "
    f"FROM exceptions GROUP BY column_name, expected_value, actual_value"
)
CUSTOMER_EXCEPTION_PATTERNS_SQL = (
    f"{_CUS_EX} SELECT column_name, expected_value, actual_value, count(DISTINCT customer_no) AS keys, count(*) AS rows "
    f"FROM exceptions GROUP BY column_name, expected_value, actual_value"
)

# Query name -> reference SQL.
ORACLE_SQL = {
    "extract_account_split": ACCOUNT_SPLIT_SQL,
    "extract_customer_split": CUSTOMER_SPLIT_SQL,
    "extract_account_split_by_upload": ACCOUNT_SPLIT_BY_UPLOAD_SQL,
    "extract_customer_split_by_upload": CUSTOMER_SPLIT_BY_UPLOAD_SQL,
    "transform_customer": TRANSFORM_CUSTOMER_SQL,
    "transform_account": TRANSFORM_ACCOUNT_SQL,
    "extract_account_scope": EXTRACT_ACCOUNT_SCOPE_SQL,
    "reconcile_customer": RECONCILE_CUSTOMER_SQL,
    "reconcile_account": RECONCILE_ACCOUNT_SQL,
    "migration_audit_customer": MIGRATION_AUDIT_CUSTOMER_SQL,
    "migration_audit_account": MIGRATION_AUDIT_ACCOUNT_SQL,
    "customer_scope_filter": CUSTOMER_SCOPE_SQL,
    "account_scope_filter": ACCOUNT_SCOPE_SQL,
    "customer_split_by_two_lists": CUSTOMER_SPLIT_BY_TWO_LISTS_SQL,
    "account_customer_type_enrich": ACCOUNT_CUSTOMER_TYPE_ENRICH_SQL,
    "account_class_remap": ACCOUNT_CLASS_REMAP_SQL,
    "account_type_from_class": ACCOUNT_TYPE_FROM_CLASS_SQL,
    "account_gl_refresh": ACCOUNT_GL_REFRESH_SQL,
    "customer_rekey": CUSTOMER_REKEY_SQL,
    "account_owner_rekey": ACCOUNT_OWNER_REKEY_SQL,
    "customer_branch_remap": CUSTOMER_BRANCH_REMAP_SQL,
    "customer_country_remap": CUSTOMER_COUNTRY_REMAP_SQL,
    "account_location_remap": ACCOUNT_LOCATION_REMAP_SQL,
    "customer_category_remap": CUSTOMER_CATEGORY_REMAP_SQL,
    "customer_limit_ccy_remap": CUSTOMER_LIMIT_CCY_REMAP_SQL,
    "account_currency_remap": ACCOUNT_CURRENCY_REMAP_SQL,
    "account_status_remap": ACCOUNT_STATUS_REMAP_SQL,
    "short_name_disambiguation": SHORT_NAME_DISAMBIGUATION_SQL,
    "duplicate_short_names": DUPLICATE_SHORT_NAMES_SQL,
    "duplicate_unique_ids": DUPLICATE_UNIQUE_IDS_SQL,
    "unique_id_nulling": UNIQUE_ID_NULLING_SQL,
    "unique_id_duplicate_flag": UNIQUE_ID_DUPLICATE_FLAG_SQL,
    "customer_reference_repoint": CUSTOMER_REFERENCE_REPOINT_SQL,
    "customer_address_merge": CUSTOMER_ADDRESS_MERGE_SQL,
    "account_address_clean": ACCOUNT_ADDRESS_CLEAN_SQL,
    "customer_field_blanking": CUSTOMER_FIELD_BLANKING_SQL,
    "customer_defaults": CUSTOMER_DEFAULTS_SQL,
    "account_clearing_backfill": ACCOUNT_CLEARING_BACKFILL_SQL,
    "external_reference_tag": EXTERNAL_REFERENCE_TAG_SQL,
    "common_columns": COMMON_COLUMNS_SQL,
    "missing_accounts": MISSING_ACCOUNTS_SQL,
    "unexpected_accounts": UNEXPECTED_ACCOUNTS_SQL,
    "migrated_accounts": MIGRATED_ACCOUNTS_SQL,
    "account_completeness_counts": ACCOUNT_COMPLETENESS_COUNTS_SQL,
    "account_exception_report": ACCOUNT_EXCEPTION_REPORT_SQL,
    "account_exception_sample": ACCOUNT_EXCEPTION_SAMPLE_SQL,
    "account_exception_summary": ACCOUNT_EXCEPTION_SUMMARY_SQL,
    "customer_completeness_counts": CUSTOMER_COMPLETENESS_COUNTS_SQL,
    "missing_customers": MISSING_CUSTOMERS_SQL,
    "unexpected_customers": UNEXPECTED_CUSTOMERS_SQL,
    "migrated_customers": MIGRATED_CUSTOMERS_SQL,
    "customer_exception_report": CUSTOMER_EXCEPTION_REPORT_SQL,
    "customer_exception_sample": CUSTOMER_EXCEPTION_SAMPLE_SQL,
    "customer_exception_summary": CUSTOMER_EXCEPTION_SUMMARY_SQL,
    "code_map_conflicts": CODE_MAP_CONFLICTS_SQL,
    "crosswalk_conflicts": CROSSWALK_CONFLICTS_SQL,
    "crosswalk_chain_resolution": CROSSWALK_CHAIN_RESOLUTION_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "unmapped_codes": UNMAPPED_CODES_SQL,
    "account_class_gaps": ACCOUNT_CLASS_GAPS_SQL,
    "gl_mapping_gaps": GL_MAPPING_GAPS_SQL,
    "orphan_accounts": ORPHAN_ACCOUNTS_SQL,
    "migrated_account_owner_check": MIGRATED_ACCOUNT_OWNER_CHECK_SQL,
    "customer_key_collisions": CUSTOMER_KEY_COLLISIONS_SQL,
    "exception_share_by_branch": EXCEPTION_SHARE_BY_BRANCH_SQL,
    "account_control_totals": ACCOUNT_CONTROL_TOTALS_SQL,
    "upload_vs_baseline_overlap": UPLOAD_VS_BASELINE_OVERLAP_SQL,
    "uploaded_not_landed": UPLOADED_NOT_LANDED_SQL,
    "upload_batch_landing": UPLOAD_BATCH_LANDING_SQL,
    "uploaded_accounts_stream": UPLOADED_ACCOUNTS_STREAM_SQL,
    "approx_completeness_counts": APPROX_COMPLETENESS_COUNTS_SQL,
    "report_catalog_publish": REPORT_CATALOG_PUBLISH_SQL,
    "account_defaults": ACCOUNT_DEFAULTS_SQL,
    "account_constant_fill": ACCOUNT_CONSTANT_FILL_SQL,
    "customer_exception_share_by_branch": CUSTOMER_EXCEPTION_SHARE_BY_BRANCH_SQL,
    "owner_concentration": OWNER_CONCENTRATION_SQL,
    "account_exception_patterns": ACCOUNT_EXCEPTION_PATTERNS_SQL,
    "customer_exception_patterns": CUSTOMER_EXCEPTION_PATTERNS_SQL,
}
