"""Reports and marts: figures rendered as the firm's display text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.formatting import percentage, with_report_text, with_six_digit_text


def format_net_income(net_income: DataFrame) -> DataFrame:
    return with_six_digit_text(net_income, "net_income_text", "company_net_income", "$").select(
        "month", "year", "net_income_text"
    )


def team_report(stats: DataFrame, brokers: DataFrame, manager_id: int) -> DataFrame:
    """One team's brokers with latest-month figures as text, largest purchase total first."""
    team = brokers.where(F.col("manager_id") == manager_id).select("broker_id", "name")
    joined = stats.join(team, "broker_id").withColumn("_total", F.col("overall_customers_investment"))
    texts = with_report_text(
        joined,
        [
            ("percent_of_sales", percentage("num_monthly_sales", "num_monthly_calls"), "%"),
            ("_investment_text", "overall_customers_investment", "$"),
            ("_max_text", "max_investment", "$"),
        ],
    )
    return texts.orderBy(F.col("_total").desc_nulls_last(), "broker_id").select(
        "broker_id",
        "name",
        "num_monthly_calls",
        "num_monthly_sales",
        "percent_of_sales",
        "last_sale",
        F.col("_investment_text").alias("overall_customers_investment"),
        F.col("_max_text").alias("max_investment"),
    )


def mart_manager(report: DataFrame) -> DataFrame:
    return report.withColumnRenamed("name", "broker_name").withColumnRenamed(
        "percent_of_sales", "percentage_of_sales"
    )


def mart_bookkeeping(salaries: DataFrame, brokers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salary text per named broker and month, and the salary rows whose broker is unknown."""
    names = brokers.select("broker_id", F.col("name").alias("broker_name"))
    named = salaries.join(names, "broker_id").withColumnRenamed("salary", "_salary")
    mart = with_six_digit_text(named, "salary", "_salary", "$").select(
        "broker_id", "broker_name", "month", "year", "salary"
    )
    unknown = salaries.join(names, "broker_id", "left_anti")
    return mart, unknown


def mart_cfo(finance: DataFrame) -> DataFrame:
    texts = with_report_text(
        finance,
        [
            ("commissions", "company_commission", "$"),
            ("expense_on_salaries", "company_expense", "$"),
            ("net_income", F.col("company_commission") - F.col("company_expense"), "$"),
        ],
    )
    return texts.select("month", "year", "commissions", "expense_on_salaries", "net_income")


def mart_ceo(team_stats: DataFrame, managers: DataFrame, brokers: DataFrame) -> DataFrame:
    mgr = managers.select("manager_id", F.col("name").alias("manager_name"))
    top = brokers.select(
        F.col("broker_id").alias("most_selling_broker_id"), F.col("name").alias("most_selling_broker_name")
    )
    joined = (
        team_stats.where(F.col("manager_id").isNotNull())
        .withColumnRenamed("most_selling_broker", "most_selling_broker_id")
        .withColumnRenamed("overall_customers_investment", "_investment")
        .join(mgr, "manager_id", "left")
        .join(top, "most_selling_broker_id", "left")
    )
    texts = with_report_text(
        joined,
        [
            ("percentage_of_sales", percentage("num_monthly_sales", "num_monthly_calls"), "%"),
            ("overall_customers_investment", "_investment", "$"),
        ],
    )
    return texts.select(
        "manager_id",
        "manager_name",
        "team_size",
        "num_monthly_calls",
        "num_monthly_sales",
        "percentage_of_sales",
        "overall_customers_investment",
        "most_selling_broker_id",
        "most_selling_broker_name",
    )
