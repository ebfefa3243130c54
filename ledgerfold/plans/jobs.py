"""The warehouse's jobs, one function per table or report.

Every job takes a ``SparkSession`` and the folder holding the raw feeds as
Parquet tables, and returns a DataFrame. Load jobs also check their input,
write quarantines and reports, and store their table under the warehouse
storage root (see ``ledgerfold.sources.storage``); they return the stored
table read back, which also cuts the plan's lineage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import (
    activity,
    calls,
    cleansing,
    dimensions,
    duplicates,
    enrich,
    holdings,
    integrity,
    marts,
    payroll,
    performance,
    quality,
)
from ledgerfold.plans.warehouse import Warehouse, to_output, warehouse_sql
from ledgerfold.sources.feeds import FEED_NAMES, Feeds, files_without_header, parse_csv_lines
from ledgerfold.sources.storage import (
    fingerprint,
    fresh_folder,
    read_table,
    storage_root,
    table_exists,
    table_path,
    write_report,
    write_table,
)

log = logging.getLogger("ledgerfold")

DEFAULT_MANAGER = 1001

#: Lines of all months that one task may write, about.
LINES_PER_SLICE = 20_000_000


def warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    return Warehouse(Feeds.from_parquet(spark, feeds_dir))


def warehouse_root(spark: SparkSession, feeds_dir: str) -> str:
    """Storage folder for the warehouse built from ``feeds_dir``."""
    absolute = os.path.abspath(feeds_dir) if "://" not in feeds_dir else feeds_dir
    tag = hashlib.sha1(absolute.encode()).hexdigest()[:10]
    base = os.path.basename(absolute.rstrip("/")) or "feeds"
    return table_path(storage_root(spark), f"warehouse-{base}-{tag}")


def _store(spark: SparkSession, feeds_dir: str, name: str, df: DataFrame, **kw) -> DataFrame:
    return write_table(df, table_path(warehouse_root(spark, feeds_dir), name), **kw)


def _report(spark: SparkSession, feeds_dir: str, name: str, df: DataFrame, what: str) -> DataFrame:
    return write_report(df, table_path(warehouse_root(spark, feeds_dir), name), what)


# ====================================================================== feeds from CSV


def load_feeds_from_csv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Loads the lines of branches' CSV files and stores each feed as a table of its own.

    All lines are parsed and stored together first, so a malformed one fails the load before any
    feed's table is touched. The tables lie in ``csv_feeds`` of the warehouse folder, where
    ``Feeds.from_parquet`` can read them. Returns the parsed lines.
    """
    lines = spark.read.parquet(table_path(feeds_dir, "csv_exports.parquet"))
    if headless := files_without_header(lines).take(5):
        raise ValueError(f"CSV files without a header line: {[row.file for row in headless]}")
    root = warehouse_root(spark, feeds_dir)
    parsed = write_table(parse_csv_lines(lines), fresh_folder(root, "csv_lines"))
    for name in FEED_NAMES:
        rows = parsed.where(F.col("feed") == name).select(f"{name}.*")
        write_table(rows, table_path(root, f"csv_feeds/{name}.parquet"))
    return parsed


# ====================================================================== cleansing


def with_email_provider(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return cleansing.with_email_provider(wh.emails)


def null_invalid_emails(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return cleansing.null_invalid_emails(wh.emails, wh.email_providers)


def rejected_emails(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Investor rows whose e-mail is blanked; stored as a report with an alert when any."""
    wh = warehouse(spark, feeds_dir)
    rows = cleansing.rejected_emails(wh.feeds.past_investors, wh.feeds.new_investors, wh.email_providers)
    return _report(spark, feeds_dir, "report_rejected_emails", rows, "e-mail addresses with unknown providers")


def normalize_email_case(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return cleansing.normalize_email_case(warehouse(spark, feeds_dir).emails)


def repair_phone_codes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return cleansing.repair_phone_codes(wh.investor_rows, wh.countries).select(
        "phone", F.col("country_id").cast("int"), "repaired_phone"
    )


# ====================================================================== integrity


def _feed_tables(wh: Warehouse) -> dict[str, DataFrame]:
    f = wh.feeds
    return {
        "brokers": f.brokers,
        "stocks": f.stocks,
        "stock_prices": f.stock_prices,
        "fx_rates": f.fx_rates,
        "past_investors": f.past_investors,
        "new_investors": f.new_investors,
    }


def check_primary_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return integrity.check_primary_keys(_feed_tables(warehouse(spark, feeds_dir)))


def check_foreign_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return integrity.check_foreign_keys(wh.fact_rows, wh.dim_broker, wh.investor_rows, wh.dim_stock)


def check_column_widths(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return integrity.check_column_widths(_feed_tables(warehouse(spark, feeds_dir)))


def check_lookup_ambiguity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    log_ = wh.feeds.call_log
    brokers = integrity.ambiguous_names(log_, "broker", wh.feeds.brokers, "name", "broker")
    stocks = integrity.ambiguous_names(
        log_.where(F.col("value").isNotNull()), "stock", wh.feeds.stocks, "name", "stock"
    )
    return brokers.unionByName(stocks).unionByName(integrity.ambiguous_countries(wh.state_matches))


# ====================================================================== dimension loads


def load_stock_types(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    return _store(spark, feeds_dir, "stock_types", (wh or warehouse(spark, feeds_dir)).stock_types)


def load_dim_stock(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Stock dimension; a repeated or NULL stock_id is reported and stops the write."""
    wh = wh or warehouse(spark, feeds_dir)
    bad = _report(
        spark,
        feeds_dir,
        "report_dim_stock_keys",
        integrity.key_violations(wh.dim_stock, ["stock_id"], "dim_stock"),
        "stock_id repeated or NULL",
    )
    if bad.take(1):
        raise ValueError("dim_stock: stock_id is not unique; see report_dim_stock_keys")
    return _store(spark, feeds_dir, "dim_stock", wh.dim_stock)


def load_dim_stock_spots(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or warehouse(spark, feeds_dir)
    _report(spark, feeds_dir, "quarantine_stock_spots", wh.spot_quarantine, "price rows quarantined")
    return _store(spark, feeds_dir, "dim_stock_spots", wh.dim_stock_spots, sort_by=["stock_id", "date"])


def append_stock_spots(spark: SparkSession, feeds_dir: str, store: str | None = None) -> DataFrame:
    """Append the ``price_updates`` batch to the stored price table; returns the appended rows.

    The stored table under ``store`` (the warehouse folder by default) is
    loaded first if it does not exist. Refused rows are stored as a report
    with their reason and raise an alert; stored rows are never changed.
    Accepted rows are written to their own folder before the append, so the
    returned rows stay what this batch added.
    """
    root = store or warehouse_root(spark, feeds_dir)
    wh = warehouse(spark, feeds_dir)
    spots_path = table_path(root, "dim_stock_spots")
    if not table_exists(spark, spots_path):
        write_table(wh.dim_stock_spots, spots_path, sort_by=["stock_id", "date"])
    stored = spark.read.parquet(spots_path)
    accepted, refused = dimensions.spot_batch(wh.feeds.price_updates, wh.feeds.stocks, stored)
    batch_root = fresh_folder(root, "spot_batch")
    write_report(refused, table_path(batch_root, "refused"), "submitted prices refused")
    added = write_table(accepted, table_path(batch_root, "accepted"), sort_by=["stock_id", "date"])
    added.write.mode("append").parquet(spots_path)
    return added


def load_countries(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    return _store(spark, feeds_dir, "countries", (wh or warehouse(spark, feeds_dir)).countries)


def load_email_providers(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    return _store(spark, feeds_dir, "email_providers", (wh or warehouse(spark, feeds_dir)).email_providers)


def load_dim_investor(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Investor dimension with the e-mail and phone rules applied; reports what it had to change."""
    wh = wh or warehouse(spark, feeds_dir)
    _report(spark, feeds_dir, "quarantine_past_investors", wh.investor_quarantine, "past investor nums with differing rows")
    _report(
        spark,
        feeds_dir,
        "dim_investor_rejected_emails",
        cleansing.rejected_emails(wh.feeds.past_investors, wh.feeds.new_investors, wh.email_providers),
        "e-mail addresses with unknown providers",
    )
    _report(
        spark,
        feeds_dir,
        "report_ambiguous_countries",
        integrity.ambiguous_countries(wh.state_matches),
        "typed countries matching several countries",
    )
    return _store(spark, feeds_dir, "dim_investor", wh.dim_investor, sort_by=["investor_id"])


def load_exchange_rates(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or warehouse(spark, feeds_dir)
    _report(spark, feeds_dir, "quarantine_exchange_rates", wh.rate_quarantine, "exchange-rate rows quarantined")
    return _store(spark, feeds_dir, "exchange_rates", wh.exchange_rates, sort_by=["er_date"])


def load_dim_manager(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    return _store(spark, feeds_dir, "dim_manager", (wh or warehouse(spark, feeds_dir)).dim_manager)


def load_dim_broker(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or warehouse(spark, feeds_dir)
    _report(
        spark,
        feeds_dir,
        "report_broker_managers",
        integrity.orphan_references(wh.dim_broker, "manager_id", wh.dim_manager, "manager_id", "manager_id"),
        "brokers whose manager is not in dim_manager",
    )
    return _store(spark, feeds_dir, "dim_broker", wh.dim_broker)


# ====================================================================== calls and the fact


def parse_call_log(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse(spark, feeds_dir).parsed_calls


def validate_call_log(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return _report(spark, feeds_dir, "quarantine_call_lines", wh.call_failures, "call-log lines quarantined")


def resolve_brokers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return calls.with_broker_id(wh.parsed_calls, wh.feeds.brokers).select(*calls.LINE_KEY, "broker_id")


def classify_calls(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return wh.parsed_calls.select(*calls.LINE_KEY, calls.classify().alias("transactiontype"))


def resolve_stocks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return calls.with_stock_id(wh.parsed_calls, wh.feeds.stocks).select(*calls.LINE_KEY, "stock_id")


def value_calls(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse(spark, feeds_dir).fact_rows.select(*calls.LINE_KEY, "transaction_value_dollars")


def _fact_for_storage(facts: DataFrame) -> DataFrame:
    return facts.withColumn("call_month", F.trunc("date", "month"))


def load_fact_call(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Fact table: quarantines failing lines, reports dangling ids, stores partitioned by call month.

    The quarantine picks the failing lines before it drops copies, so the lines of the log are
    shuffled whole for the facts alone.
    """
    wh = wh or warehouse(spark, feeds_dir)
    source = _fact_source(spark, feeds_dir)
    _report(spark, feeds_dir, "fact_call_quarantine", wh.call_failures, "call-log lines quarantined")
    stored = _store(
        spark,
        feeds_dir,
        "fact_call",
        _fact_for_storage(wh.fact_call),
        partition_by=["call_month"],
        sort_by=["source_file", "line_no"],
        slices=1 + wh.feeds.call_log.count() // LINES_PER_SLICE,
    )
    facts = stored.drop("call_month")
    _report(
        spark,
        feeds_dir,
        "report_fact_orphans",
        integrity.check_foreign_keys(facts, wh.dim_broker, wh.investor_rows, wh.dim_stock),
        "fact ids with no dimension row",
    )
    _store(spark, feeds_dir, "fact_call_source", spark.createDataFrame([(source,)], "source string"))
    return facts.select("call_id", *calls.FACT_COLUMNS)


def _fact_source(spark: SparkSession, feeds_dir: str) -> str:
    """A digest of the feeds that the facts are made of."""
    return fingerprint(spark, [table_path(feeds_dir, f"{n}.parquet") for n in ("call_log", "brokers", "stocks", "stock_prices")])


def stored_facts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The stored fact table with its call_month, loaded first if the feeds have changed since."""
    root = warehouse_root(spark, feeds_dir)
    source = table_path(root, "fact_call_source")
    if not table_exists(spark, source) or read_table(spark, source).first()[0] != _fact_source(spark, feeds_dir):
        load_fact_call(spark, feeds_dir)
    return read_table(spark, table_path(root, "fact_call"))


# ====================================================================== enrichment


def calls_full_info(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse(spark, feeds_dir).calls_full_info_with_ids


def transactions_full_info(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return enrich.transactions(warehouse(spark, feeds_dir).calls_full_info_with_ids)


def with_exchange_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return enrich.with_exchange_rate(wh.calls_full_info, wh.exchange_rates).select(
        *calls.LINE_KEY, "currency", "exchange_rate"
    )


def with_spot_price(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return enrich.with_spot_price(wh.fact_rows, wh.dim_stock_spots).select(
        *calls.LINE_KEY, "stock_id", "date", "spot_price"
    )


def with_company_commission(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return to_output(wh.commissions.select(*calls.LINE_KEY, "date", "commission"))


# ====================================================================== pay and finance


def brokers_work_days(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return payroll.brokers_work_days(warehouse(spark, feeds_dir).fact_rows)


def brokers_monthly_commission(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return to_output(payroll.brokers_monthly_commission(wh.typed_calls, wh.rates))


def brokers_monthly_salary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(warehouse(spark, feeds_dir).salaries)


def company_monthly_commissions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(warehouse(spark, feeds_dir).company_commissions)


def company_salary_expense(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(warehouse(spark, feeds_dir).company_expense)


def company_net_income(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(warehouse(spark, feeds_dir).net_income)


def format_report_columns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return marts.format_net_income(warehouse(spark, feeds_dir).net_income)


def broker_commission_by_stock_type(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each broker's monthly commission by stock type: how much of the pay comes from the higher rate."""
    wh = warehouse(spark, feeds_dir)
    return to_output(payroll.commission_by_stock_type(wh.typed_calls, wh.rates))


def payroll_back_pay(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What each broker is still owed for months that were closed before late call lines came in."""
    wh = warehouse(spark, feeds_dir)
    facts = wh.facts_of(calls.valid_lines(wh.parsed_calls), keep=("logged_at",))
    return to_output(payroll.back_pay(enrich.with_stock_type(facts, wh.dim_stock), wh.rates))


def broker_payslip(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    names = wh.dim_broker.select("broker_id", F.col("name").alias("broker_name"))
    slip = wh.pay_parts.join(names, "broker_id", "left").select(
        "broker_id", "broker_name", "month", "year", "work_days", "base_pay", "monthly_commission", "salary"
    )
    return to_output(slip)


def broker_salary_change(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(payroll.broker_salary_change(warehouse(spark, feeds_dir).salaries))


def daily_company_commission(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(payroll.daily_company_commission(warehouse(spark, feeds_dir).commissions))


# ====================================================================== performance


def last_month_calls(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Enriched calls of the latest month, of which only that month's stored facts are read."""
    facts = stored_facts(spark, feeds_dir)
    latest = facts.agg(F.max("call_month")).first()[0]
    return warehouse(spark, feeds_dir).with_full_info(facts.where(F.col("call_month") == F.lit(latest)))


def brokers_stats_last_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(warehouse(spark, feeds_dir).brokers_stats_last_month)


def top_broker_per_team(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return performance.top_broker_per_team(wh.brokers_stats_last_month, wh.dim_broker)


def teams_stats_last_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(warehouse(spark, feeds_dir).teams_stats_last_month)


def brokers_monthly_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(performance.brokers_monthly_stats(warehouse(spark, feeds_dir).fact_rows))


def teams_monthly_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    stats = performance.brokers_monthly_stats(wh.fact_rows)
    return to_output(performance.teams_stats(stats, wh.dim_broker, ("month", "year")))


def inactive_brokers_last_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return performance.inactive_brokers(wh.dim_broker, wh.last_month_facts)


def team_report(spark: SparkSession, feeds_dir: str, manager_id: int = DEFAULT_MANAGER) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return marts.team_report(wh.brokers_stats_last_month, wh.dim_broker, manager_id)


# ====================================================================== marts


def mart_bookkeeping(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or warehouse(spark, feeds_dir)
    # Stored, the salaries are worked out once for the mart and the report.
    salaries = write_table(wh.salaries, fresh_folder(warehouse_root(spark, feeds_dir), "salaries"))
    mart, unknown = marts.mart_bookkeeping(salaries, wh.dim_broker)
    _report(spark, feeds_dir, "report_salary_unknown_brokers", to_output(unknown), "salaries of unknown brokers")
    return _store(spark, feeds_dir, "mart_bookkeeping", mart)


def mart_cfo(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or warehouse(spark, feeds_dir)
    return _store(spark, feeds_dir, "mart_cfo", marts.mart_cfo(wh.company_finance))


def mart_manager(spark: SparkSession, feeds_dir: str, manager_id: int = DEFAULT_MANAGER, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or warehouse(spark, feeds_dir)
    report = marts.team_report(wh.brokers_stats_last_month, wh.dim_broker, manager_id)
    return _store(spark, feeds_dir, f"mart_manager_{manager_id}", marts.mart_manager(report))


def mart_ceo(spark: SparkSession, feeds_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or warehouse(spark, feeds_dir)
    mart = marts.mart_ceo(wh.teams_stats_last_month, wh.dim_manager, wh.dim_broker)
    return _store(spark, feeds_dir, "mart_ceo", mart)


# ====================================================================== ad-hoc SQL

CALLS_PER_COUNTRY = """
    SELECT country_name, description, count(*) AS n_calls, count(DISTINCT f.investor_id) AS n_investors,
           CAST(sum(TRY_CAST(transaction_value_dollars AS DECIMAL(34, 12))) AS DOUBLE) AS total_dollars
    FROM fact_call f
    JOIN transaction_types t ON t.transactiontype_id = f.transactiontype
    LEFT JOIN dim_investor i ON i.investor_id = f.investor_id
    LEFT JOIN countries c ON c.country_id = i.country_id
    WHERE f.date BETWEEN :from_date AND :to_date
    GROUP BY country_name, description
"""


def calls_per_country(
    spark: SparkSession,
    feeds_dir: str,
    from_date: dt.date = dt.date(2024, 1, 1),
    to_date: dt.date = dt.date(2024, 3, 31),
) -> DataFrame:
    """Calls per investor country and outcome in a period, by SQL over the warehouse's views."""
    return warehouse_sql(warehouse(spark, feeds_dir), CALLS_PER_COUNTRY, {"from_date": from_date, "to_date": to_date})


# ====================================================================== data quality


def trades_missing_price(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return quality.trades_missing_price(wh.fact_rows, wh.dim_stock)


def duplicate_call_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.duplicate_call_lines(calls.distinct_lines(warehouse(spark, feeds_dir).feeds.call_log))


def late_call_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.late_call_lines(warehouse(spark, feeds_dir).parsed_calls)


def price_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.price_gaps(warehouse(spark, feeds_dir).dim_stock_spots)


def fx_rate_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = warehouse(spark, feeds_dir)
    return quality.fx_rate_gaps(wh.exchange_rates, wh.fact_rows)


def audit_call_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accounts for every line of every call-log file: received, repeated, missing, rejected or loaded."""
    wh = warehouse(spark, feeds_dir)
    lines = wh.facts_of(wh.parsed_calls.withColumn("reason", calls.failure_reason()), keep=("reason",))
    return quality.audit_call_load(wh.feeds.call_log, lines)


def duplicate_investors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Investors who were entered more than once under the same or a similar name, in groups to merge."""
    root = warehouse_root(spark, feeds_dir)
    investors = write_table(warehouse(spark, feeds_dir).dim_investor, fresh_folder(root, "investors"))
    return duplicates.duplicate_investors(investors, lambda table: write_table(table, fresh_folder(root, "links")))


# ====================================================================== holdings


def investor_holdings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each investor's shares of each stock and their worth at the latest price."""
    wh = warehouse(spark, feeds_dir)
    return to_output(holdings.investor_holdings(wh.facts_of(wh.traded_lines, keep=("price",)), wh.dim_stock_spots))


def realised_gains(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The gain or loss of every sale against what the sold shares cost, first bought first sold."""
    wh = warehouse(spark, feeds_dir)
    facts = wh.facts_of(wh.traded_lines, keep=("logged_at", "price"))
    return to_output(holdings.realised_gains(facts, wh.dim_stock_spots))


def trades_at_last_price(spark: SparkSession, feeds_dir: str, days: int = 7) -> DataFrame:
    """Every trade's dollar value, share counts priced by the latest price of the last ``days`` days."""
    wh = warehouse(spark, feeds_dir)
    prices = holdings.carried_prices(wh.dim_stock_spots, days)
    facts = calls.fact_rows(wh.traded_lines, wh.feeds.brokers, wh.feeds.stocks, prices, keep=("price_date",))
    return facts.select(
        *calls.LINE_KEY, "stock_id", "date", "price_date", F.col("transaction_value_dollars").alias("value_dollars")
    )


# ====================================================================== activity


def stock_monthly_turnover(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(activity.stock_monthly_turnover(warehouse(spark, feeds_dir).transactions))


def investor_monthly_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(activity.investor_monthly_activity(warehouse(spark, feeds_dir).fact_rows))


def investor_commission_value(spark: SparkSession, feeds_dir: str) -> DataFrame:
    out = activity.investor_commission_value(warehouse(spark, feeds_dir).commissions)
    return to_output(out.select("investor_id", "currency", "n_transactions", "total_commission"))


def currency_commission_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return to_output(activity.currency_commission_by_month(warehouse(spark, feeds_dir).commissions))


def transactions_local_currency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return activity.transactions_local_currency(warehouse(spark, feeds_dir).rated_transactions)


def approx_distinct_investors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return activity.approx_distinct_investors(warehouse(spark, feeds_dir).fact_rows)


def approx_trade_value_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return activity.approx_trade_value_quantiles(warehouse(spark, feeds_dir).transactions)
