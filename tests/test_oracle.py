"""Each query with reference SQL returns exactly the SQL's rows (DuckDB) at sf0.01."""

import decimal
import os

import duckdb
import pytest

from veilframe.plans import changes, masking, oracle_sql, profiles

TABLES = ["users_raw", "user_changes", "user_files", "workbook_files", "mask_rules", "fake_vocab",
          "customer", "orders", "events"]

CASES = {
    "parse_salary": (masking.parse_salaries, oracle_sql.PARSE_SALARY_SQL),
    "salary_bands": (masking.salary_bands, oracle_sql.SALARY_BANDS_SQL),
    "salary_band_counts": (profiles.salary_band_counts, oracle_sql.SALARY_BAND_COUNTS_SQL),
    "salary_parse_failures": (profiles.salary_parse_failures, oracle_sql.SALARY_PARSE_FAILURES_SQL),
    "dedupe_changes": (changes.dedupe_changes, oracle_sql.DEDUPE_CHANGES_SQL),
    "late_changes": (changes.late_changes, oracle_sql.LATE_CHANGES_SQL),
    "changes_per_user_top": (changes.changes_per_user_top, oracle_sql.CHANGES_PER_USER_TOP_SQL),
    "changes_per_day": (changes.changes_per_day, oracle_sql.CHANGES_PER_DAY_SQL),
    "current_users_from_changes": (changes.current_users_from_changes, oracle_sql.CURRENT_USERS_FROM_CHANGES_SQL),
    "email_domain_profile": (profiles.email_domain_profile, oracle_sql.EMAIL_DOMAIN_PROFILE_SQL),
    "count_rows": (profiles.count_rows, oracle_sql.COUNT_ROWS_SQL),
    "validate_mask_rules": (profiles.validate_mask_rules, oracle_sql.VALIDATE_MASK_RULES_SQL),
    "pseudonym_keys": (masking.pseudonym_keys, oracle_sql.PSEUDONYM_KEYS_SQL),
    "mask_ibans": (masking.mask_ibans, oracle_sql.MASK_IBANS_SQL),
    "mask_names": (masking.mask_names, oracle_sql.MASK_NAMES_SQL),
    "mask_emails": (masking.mask_emails, oracle_sql.MASK_EMAILS_SQL),
    "mask_customer_view": (masking.mask_customer_view, oracle_sql.MASK_CUSTOMER_VIEW_SQL),
    "mask_event_users": (masking.mask_event_users, oracle_sql.MASK_EVENT_USERS_SQL),
    "fake_name_collisions": (masking.fake_name_collisions, oracle_sql.FAKE_NAME_COLLISIONS_SQL),
    "mask_addresses": (masking.mask_addresses, oracle_sql.MASK_ADDRESSES_SQL),
    "mask_names_by_country": (masking.mask_names_by_country, oracle_sql.MASK_NAMES_BY_COUNTRY_SQL),
    "pseudonymize_order_customers": (masking.pseudonymize_order_customers, oracle_sql.PSEUDONYMIZE_ORDER_CUSTOMERS_SQL),
    "duplicate_emails": (profiles.duplicate_emails, oracle_sql.DUPLICATE_EMAILS_SQL),
    "generate_synthetic_users": (masking.generate_synthetic_users, oracle_sql.GENERATE_SYNTHETIC_USERS_SQL),
    "mask_keep_source": (masking.mask_keep_source, oracle_sql.MASK_KEEP_SOURCE_SQL),
    "sample_masked_users": (masking.sample_masked_users, oracle_sql.SAMPLE_MASKED_USERS_SQL),
    "masked_leak_check": (masking.masked_leak_check, oracle_sql.MASKED_LEAK_CHECK_SQL),
    "stream_band_counts_hourly": (None, oracle_sql.STREAM_BAND_COUNTS_HOURLY_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_duck(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, folder_and_duck, name):
    folder, con = folder_and_duck
    fn, sql = CASES[name]
    if fn is None:
        from veilframe.plans import streams

        fn = streams.stream_band_counts_hourly
    assert _rows(fn(spark, folder).collect()) == _rows(con.execute(sql).fetchall())
