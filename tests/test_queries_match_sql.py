"""Every exact warehouse job equals its reference SQL, run by DuckDB over the same tables."""

import pytest
import support

from ledgerfold.plans import build, jobs
from ledgerfold.plans import reference_sql as ref
from ledgerfold.sources.storage import fresh_folder, storage_root

JOBS = [
    (jobs.with_email_provider, ref.EMAIL_PROVIDER_SQL),
    (jobs.null_invalid_emails, ref.NULL_INVALID_EMAILS_SQL),
    (jobs.rejected_emails, ref.REJECTED_EMAILS_SQL),
    (jobs.normalize_email_case, ref.NORMALIZE_EMAIL_CASE_SQL),
    (jobs.repair_phone_codes, ref.REPAIR_PHONE_CODES_SQL),
    (jobs.check_primary_keys, ref.PRIMARY_KEY_VIOLATIONS_SQL),
    (jobs.check_foreign_keys, ref.FOREIGN_KEY_ORPHANS_SQL),
    (jobs.check_column_widths, ref.COLUMN_WIDTH_VIOLATIONS_SQL),
    (jobs.check_lookup_ambiguity, ref.AMBIGUOUS_LOOKUPS_SQL),
    (jobs.load_stock_types, ref.STOCK_TYPES_SQL),
    (jobs.load_dim_stock, ref.DIM_STOCK_SQL),
    (jobs.load_dim_stock_spots, ref.DIM_STOCK_SPOTS_SQL),
    (jobs.load_countries, ref.COUNTRIES_SQL),
    (jobs.load_email_providers, ref.EMAIL_PROVIDERS_SQL),
    (jobs.load_dim_investor, ref.DIM_INVESTOR_SQL),
    (jobs.load_exchange_rates, ref.EXCHANGE_RATES_SQL),
    (jobs.load_dim_manager, ref.DIM_MANAGER_SQL),
    (jobs.load_dim_broker, ref.DIM_BROKER_SQL),
    (jobs.parse_call_log, ref.PARSED_CALL_LOG_SQL),
    (jobs.validate_call_log, ref.CALL_LINE_FAILURES_SQL),
    (jobs.resolve_brokers, ref.BROKER_IDS_SQL),
    (jobs.classify_calls, ref.TRANSACTION_TYPES_SQL),
    (jobs.resolve_stocks, ref.STOCK_IDS_SQL),
    (jobs.value_calls, ref.CALL_VALUES_SQL),
    (jobs.load_fact_call, ref.FACT_CALL_SQL),
    (jobs.calls_full_info, ref.CALLS_FULL_INFO_SQL),
    (jobs.transactions_full_info, ref.TRANSACTIONS_FULL_INFO_SQL),
    (jobs.with_exchange_rate, ref.EXCHANGE_RATE_PER_CALL_SQL),
    (jobs.with_spot_price, ref.SPOT_PRICE_PER_CALL_SQL),
    (jobs.with_company_commission, ref.COMPANY_COMMISSION_PER_TRADE_SQL),
    (jobs.brokers_work_days, ref.BROKERS_WORK_DAYS_SQL),
    (jobs.brokers_monthly_commission, ref.BROKERS_MONTHLY_COMMISSION_SQL),
    (jobs.brokers_monthly_salary, ref.BROKERS_MONTHLY_SALARY_SQL),
    (jobs.company_monthly_commissions, ref.COMPANY_MONTHLY_COMMISSIONS_SQL),
    (jobs.company_salary_expense, ref.COMPANY_SALARY_EXPENSE_SQL),
    (jobs.company_net_income, ref.COMPANY_NET_INCOME_SQL),
    (jobs.format_report_columns, ref.NET_INCOME_TEXT_SQL),
    (jobs.trades_missing_price, ref.TRADES_MISSING_PRICE_SQL),
    (jobs.duplicate_call_lines, ref.DUPLICATE_CALL_LINES_SQL),
    (jobs.late_call_lines, ref.LATE_CALL_LINES_SQL),
    (jobs.price_gaps, ref.PRICE_GAPS_SQL),
    (jobs.fx_rate_gaps, ref.FX_RATE_GAPS_SQL),
    (jobs.inactive_brokers_last_month, ref.INACTIVE_BROKERS_SQL),
    (jobs.last_month_calls, ref.LAST_MONTH_CALLS_SQL),
    (jobs.brokers_stats_last_month, ref.BROKERS_STATS_LAST_MONTH_SQL),
    (jobs.top_broker_per_team, ref.TOP_BROKER_PER_TEAM_SQL),
    (jobs.teams_stats_last_month, ref.TEAMS_STATS_LAST_MONTH_SQL),
    (jobs.team_report, ref.TEAM_REPORT_SQL),
    (jobs.mart_bookkeeping, ref.MART_BOOKKEEPING_SQL),
    (jobs.mart_cfo, ref.MART_CFO_SQL),
    (jobs.mart_manager, ref.MART_MANAGER_SQL),
    (jobs.mart_ceo, ref.MART_CEO_SQL),
    (jobs.brokers_monthly_stats, ref.BROKERS_MONTHLY_STATS_SQL),
    (jobs.teams_monthly_stats, ref.TEAMS_MONTHLY_STATS_SQL),
    (jobs.broker_payslip, ref.BROKER_PAYSLIP_SQL),
    (jobs.stock_monthly_turnover, ref.STOCK_MONTHLY_TURNOVER_SQL),
    (jobs.investor_monthly_activity, ref.INVESTOR_MONTHLY_ACTIVITY_SQL),
    (jobs.investor_commission_value, ref.INVESTOR_COMMISSION_VALUE_SQL),
    (jobs.currency_commission_by_month, ref.CURRENCY_COMMISSION_BY_MONTH_SQL),
    (jobs.transactions_local_currency, ref.TRANSACTIONS_LOCAL_CURRENCY_SQL),
    (jobs.broker_salary_change, ref.BROKER_SALARY_CHANGE_SQL),
    (jobs.payroll_back_pay, ref.PAYROLL_BACK_PAY_SQL),
    (jobs.audit_call_load, ref.AUDIT_CALL_LOAD_SQL),
    (jobs.duplicate_investors, ref.DUPLICATE_INVESTORS_SQL),
    (jobs.investor_holdings, ref.INVESTOR_HOLDINGS_SQL),
    (jobs.trades_at_last_price, ref.TRADES_AT_LAST_PRICE_SQL),
    (build.build_warehouse, ref.WAREHOUSE_TABLES_SQL),
    (jobs.daily_company_commission, ref.DAILY_COMPANY_COMMISSION_SQL),
]


@pytest.fixture(scope="module")
def odd():
    folder = support.data_dir("odd")
    return folder, support.duck(folder)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    folder, con = odd
    problems = support.diff(support.spark_rows(job(spark, folder)), support.duck_rows(con, sql))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.brokers_monthly_salary, ref.BROKERS_MONTHLY_SALARY_SQL), (jobs.mart_ceo, ref.MART_CEO_SQL)],
    ids=["brokers_monthly_salary", "mart_ceo"],
)
def test_job_matches_sql_at_smallest_scale(spark, job, sql):
    folder = support.data_dir("sf0.001")
    problems = support.diff(support.spark_rows(job(spark, folder)), support.duck_rows(support.duck(folder), sql))
    assert not problems, "\n".join(problems)


def test_price_batch_appends_once(spark, odd):
    folder, con = odd
    store = fresh_folder(storage_root(spark), "test-append-spots")
    first = jobs.append_stock_spots(spark, folder, store=store)
    problems = support.diff(support.spark_rows(first), support.duck_rows(con, ref.APPENDED_STOCK_SPOTS_SQL))
    assert not problems, "\n".join(problems)
    # The same batch again: every key is stored now, so nothing is appended.
    assert jobs.append_stock_spots(spark, folder, store=store).count() == 0
    stored = spark.read.parquet(f"{store}/dim_stock_spots")
    assert stored.count() == stored.select("stock_id", "date").distinct().count()
