"""Jobs that keep a whole warehouse up to date: building it from the feeds, and refreshing its reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.text import parse_day_first
from ledgerfold.operators import calls, dimensions, enrich, payroll
from ledgerfold.plans import jobs
from ledgerfold.plans.warehouse import Warehouse, to_output
from ledgerfold.sources.storage import fresh_folder, read_table, table_exists, table_path, write_table

MONTH = ["month", "year"]


def build_warehouse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stores all lookups, dimensions, prices, facts and marts, and returns each table's number of rows.

    Every table is built from those stored before it, so the marts agree with the stored facts.
    Tables are replaced whole, so the job can be run again at any time. Rows that cannot be loaded go
    to the quarantines and reports of the single load jobs.
    """
    wh = jobs.warehouse(spark, feeds_dir)
    tables = {"stock_types": jobs.load_stock_types(spark, feeds_dir, wh)}
    types = dimensions.transaction_types(spark)
    tables["transaction_types"] = write_table(types, table_path(jobs.warehouse_root(spark, feeds_dir), "transaction_types"))
    tables["countries"] = wh.countries = jobs.load_countries(spark, feeds_dir, wh)
    tables["email_providers"] = wh.email_providers = jobs.load_email_providers(spark, feeds_dir, wh)
    tables["exchange_rates"] = jobs.load_exchange_rates(spark, feeds_dir, wh)
    tables["dim_stock"] = wh.dim_stock = jobs.load_dim_stock(spark, feeds_dir, wh)
    tables["dim_stock_spots"] = jobs.load_dim_stock_spots(spark, feeds_dir, wh)
    wh.use_prices(tables["dim_stock_spots"])
    tables["dim_manager"] = wh.dim_manager = jobs.load_dim_manager(spark, feeds_dir, wh)
    tables["dim_broker"] = wh.dim_broker = jobs.load_dim_broker(spark, feeds_dir, wh)
    tables["dim_investor"] = wh.dim_investor = jobs.load_dim_investor(spark, feeds_dir, wh)
    wh.investor_currency = enrich.investor_currency(wh.dim_investor.select("investor_id", "country_id"), wh.countries)
    tables["fact_call"] = jobs.load_fact_call(spark, feeds_dir, wh)
    wh.use_facts(jobs.stored_facts(spark, feeds_dir))
    # Salaries and finance are made of the same totals, so the marts need one pass over all calls.
    wh.use_totals(write_table(wh.monthly_totals, fresh_folder(jobs.warehouse_root(spark, feeds_dir), "totals")))
    tables["mart_bookkeeping"] = jobs.mart_bookkeeping(spark, feeds_dir, wh)
    tables["mart_cfo"] = jobs.mart_cfo(spark, feeds_dir, wh)
    tables["mart_manager"] = jobs.mart_manager(spark, feeds_dir, wh=wh)
    tables["mart_ceo"] = jobs.mart_ceo(spark, feeds_dir, wh)
    counts = [table.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows")) for name, table in tables.items()]
    return reduce(DataFrame.union, counts)


# ------------------------------------------------------------------ monthly reports

REPORTS = ("brokers_monthly_salary", "company_monthly_commissions", "company_salary_expense", "company_net_income")


def _months_of(lines: DataFrame) -> DataFrame:
    """The first days of the months in which ``lines`` have a call that can be loaded."""
    return calls.valid_lines(calls.dated_lines(lines)).select(F.trunc("call_date", "month").alias("_month")).distinct()


def refresh_monthly_reports(wh: Warehouse, store: str, load: str, new_lines: DataFrame | None = None) -> None:
    """Rewrites the stored monthly reports under ``store`` for the months in which ``new_lines`` have calls.

    ``wh`` holds all lines, the new ones included; without ``new_lines`` every month is written. Only
    the lines of those months are resolved, and all other months' folders stay as they are. ``load``
    names the load: the commissions table remembers which one last wrote a month, and the net income
    before it. So a load that was stopped can be run again and leaves the same tables.
    """
    spark = wh.feeds.call_log.sparkSession
    if new_lines is not None:
        # Calendar months are few, whatever the size of the log.
        months = F.broadcast(_months_of(new_lines))
        log = wh.feeds.call_log
        touched = log.join(months, F.trunc(parse_day_first("call_date"), "month") == F.col("_month"), "left_semi")
        wh = wh.with_call_log(touched)
    folder = fresh_folder(store, f"refresh-{load}")
    # One pass over the calls; all reports are made of its totals per broker and month.
    totals = write_table(wh.monthly_totals, table_path(folder, "totals"))
    salaries = payroll.total_salaries(totals, wh.rates)
    commissions = payroll.total_commissions(totals)
    expense = payroll.company_salary_expense(salaries)
    income = payroll.company_net_income(commissions.join(expense, MONTH))
    reports = (salaries, _with_previous_income(spark, commissions, store, load), expense, income)
    # Everything is computed before the first month is replaced.
    done = [write_table(to_output(report), table_path(folder, name)) for name, report in zip(REPORTS, reports, strict=True)]
    for name, report in zip(REPORTS, done, strict=True):
        writer = report.repartition(*MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("year", "month").parquet(table_path(store, name))


def _with_previous_income(spark: SparkSession, commissions: DataFrame, store: str, load: str) -> DataFrame:
    """``commissions`` with the load's name and the net income that was stored before it."""
    named = commissions.withColumn("load", F.lit(load))
    if not table_exists(spark, table_path(store, REPORTS[-1])):
        return named.withColumn("previous_net_income", F.lit(None).cast("double"))
    stored, income = (read_table(spark, table_path(store, name)) for name in (REPORTS[1], REPORTS[-1]))
    before = F.when(F.col("load") == load, F.col("previous_net_income")).otherwise(F.col("company_net_income"))
    return named.join(stored.join(income, MONTH, "left").select(*MONTH, before.alias("previous_net_income")), MONTH, "left")


def monthly_reports(spark: SparkSession, store: str, load: str) -> DataFrame:
    """The stored company reports side by side, which months the load called ``load`` wrote, and their net income before."""
    commissions, expense, income = (read_table(spark, table_path(store, name)) for name in REPORTS[1:])
    refreshed = F.col("load") == load
    return (
        commissions.join(expense, MONTH, "left")
        .join(income, MONTH, "left")
        .select(
            *MONTH,
            "company_commission",
            "company_expense",
            "company_net_income",
            F.when(refreshed, F.col("previous_net_income")).otherwise(F.col("company_net_income")).alias("previous_net_income"),
            refreshed.alias("refreshed"),
        )
    )
