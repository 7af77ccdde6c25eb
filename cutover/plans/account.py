"""Account migration rules: derive the expected target accounts from the legacy master.

Steps, in order:

1. keep accounts other than term deposits, open, outside the excluded branches;
2. attach the owner's customer type, by the owner's *legacy* customer number;
3. account class = target class for (class, customer type); a miss gives NULL;
4. account type = class type of the *new* class from the class master;
5. BRANCH map on the branch code;
6. COUNTRY map, then fixed overrides, on location and country code;
7. CCY map on both currencies, then STATUS map on the account status;
8. ledger lines from the table keyed by *new* class and *new* status;
9. re-point the owner at the target customer number through the crosswalk;
10. ATM fields are blanked;
11. characters the target rejects are stripped from the address lines;
12. a missing clearing account number takes the account number.

The owner lookup (step 2) and the re-key (step 9) join on the owner's number,
and one owner may hold a large share of all accounts. The owners holding at
least a set share of the in-scope accounts are found once, and both joins
spread those owners' rows over many tasks by salting (``cutover.operators.skew``).
The class, type and ledger lookups are small fixed tables, which Spark
broadcasts by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions import fills, text
from cutover.operators import scope
from cutover.operators.skew import HOT_SHARE, MIN_HOT_ROWS, hot_values
from cutover.operators.lookup import CodeMaps, attach, lookup_replace, rekey, remap
from cutover.operators.lookup import remap_values
from cutover.plans.customer import COUNTRY_OVERRIDES

KEY = "cust_ac_no"
OWNER = "cust_no"
OWNER_SALT = "__owner_salt"

ADDRESS_COLUMNS = ["address1", "address2", "address3", "address4"]
ATM_COLUMNS = ["atm", "atm_facility"]
CODE_DOMAINS = ("BRANCH", "COUNTRY", "CCY", "STATUS")

# Target defaults for NULL account fields, applied when accounts are written.
ACCOUNT_DEFAULTS = {
    "ccy": "NGN",
    "limit_ccy": "NGN",
    "location": "NG",
    "country_code": "NG",
    "cheque_book_facility": "N",
}

# Account fields the target expects as the constant '0' on every migrated account.
CONSTANT_ZERO_FIELDS = ["atm", "atm_facility"]


def with_customer_type(
    accounts: DataFrame, legacy_customer: DataFrame, hot: DataFrame | None = None, salt_column: str | None = None
) -> DataFrame:
    """Step 2: append the owner's customer type; repeated customer rows multiply accounts."""
    return attach(
        accounts,
        legacy_customer,
        OWNER,
        "customer_no",
        {"customer_type": "customer_type"},
        hot=hot,
        spread_by=[KEY],
        salt_column=salt_column,
    )


def remap_class(enriched: DataFrame, class_map: DataFrame) -> DataFrame:
    """Step 3: the target class for (legacy class, customer type); a miss gives NULL."""
    return lookup_replace(
        enriched,
        class_map,
        on={"account_class": "src_class", "customer_type": "customer_type"},
        take={"account_class": "dst_class"},
    )


def type_from_class(df: DataFrame, account_class: DataFrame) -> DataFrame:
    """Step 4: the product type of the (new) class; a miss or NULL class gives NULL."""
    return lookup_replace(
        df, account_class, on={"account_class": "account_class"}, take={"account_type": "ac_class_type"}
    )


def refresh_ledger_lines(df: DataFrame, status_gl: DataFrame) -> DataFrame:
    """Step 8: debit and credit ledger lines from (class, status); a miss gives NULL."""
    return lookup_replace(
        df,
        status_gl,
        on={"account_class": "account_class", "acc_status": "acc_status"},
        take={"dr_gl": "dr_gl", "cr_gl": "cr_gl"},
    )


def remap_location(df: DataFrame, maps: CodeMaps, columns=("location", "country_code")) -> DataFrame:
    """Step 6: COUNTRY map, then the fixed overrides on its output."""
    return remap_values(remap(df, list(columns), maps.mapping("COUNTRY")), list(columns), COUNTRY_OVERRIDES)


def expected_accounts(
    legacy_account: DataFrame,
    legacy_customer: DataFrame,
    crosswalk: DataFrame,
    maps: CodeMaps,
    class_map: DataFrame,
    account_class: DataFrame,
    status_gl: DataFrame,
    hot_share: float = HOT_SHARE,
    min_hot_rows: int = MIN_HOT_ROWS,
    rekey_owners: bool = True,
) -> DataFrame:
    """All twelve account rules in order; returns the legacy account columns.

    ``rekey_owners=False`` leaves step 9 out, so that accounts keep their owners' legacy numbers.

    ``hot_share`` and ``min_hot_rows`` decide which owners are salted in the
    two owner joins (see ``cutover.operators.skew``).
    """
    columns = legacy_account.columns
    df = scope.accounts_in_scope(legacy_account)
    # The hot-owner set is tiny by construction (at most 1 / hot_share rows).
    hot = hot_values(df, F.col(OWNER), hot_share, min_hot_rows)
    # Both owner joins run on (owner, salt); the second reuses the first's salt,
    # so the accounts are shuffled by owner once for both.
    df = with_customer_type(df, legacy_customer, hot, OWNER_SALT)
    df = remap_class(df, class_map)
    df = type_from_class(df, account_class)
    df = remap(df, "branch_code", maps.mapping("BRANCH"))
    df = remap_location(df, maps)
    df = remap(df, ["ccy", "limit_ccy"], maps.mapping("CCY"))
    df = remap(df, "acc_status", maps.mapping("STATUS"))
    df = refresh_ledger_lines(df, status_gl)
    if rekey_owners:
        df = rekey(df, OWNER, crosswalk, hot=hot, spread_by=[KEY], salt_column=OWNER_SALT)
    df = fills.blank(df, ATM_COLUMNS)
    df = text.strip_chars(df, ADDRESS_COLUMNS)
    df = fills.backfill(df, "clearing_ac_no", KEY)
    return df.select(*columns)
