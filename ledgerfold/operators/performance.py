"""Broker and team performance: the latest month and every month.

A "sale" in these reports is an investor purchase (type 1). A team is a
manager and the brokers whose manager that is; managers manage themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import money
from ledgerfold.functions.text import calendar_month

NO_SALE_DATE = dt.date(1751, 1, 1)


def _purchase_value() -> Column:
    """x: the value of a purchase, 0 for any other call."""
    return F.when(F.col("transactiontype") == 1, money("transaction_value_dollars")).otherwise(
        money(F.lit(0))
    )


def broker_stat_aggs() -> list[Column]:
    purchase = F.col("transactiontype") == 1
    x = _purchase_value()
    return [
        F.count(F.lit(1)).alias("num_monthly_calls"),
        F.count_if(purchase).alias("num_monthly_sales"),
        F.coalesce(F.max(F.when(purchase, F.col("date"))), F.lit(NO_SALE_DATE)).alias("last_sale"),
        F.sum(x).alias("overall_customers_investment"),
        F.max(x).alias("max_investment"),
    ]


def brokers_stats(calls: DataFrame) -> DataFrame:
    """One row per broker over the given calls (e.g. the latest month)."""
    return calls.groupBy("broker_id").agg(*broker_stat_aggs())


def brokers_monthly_stats(calls: DataFrame) -> DataFrame:
    return calls.groupBy("broker_id", *calendar_month()).agg(*broker_stat_aggs())


def _best_broker() -> Column:
    """The broker with the largest non-NULL purchase total; the lowest id wins ties.

    A max over (total, -broker_id) is a plain aggregation with map-side
    combining, so no team's rows have to be sorted in one task.
    """
    total = F.col("overall_customers_investment")
    best = F.max(F.when(total.isNotNull(), F.struct(total, (-F.col("broker_id")).alias("neg_id"))))
    return (-best["neg_id"]).alias("most_selling_broker")


def top_broker_per_team(stats: DataFrame, brokers: DataFrame) -> DataFrame:
    teams = brokers.where(F.col("manager_id").isNotNull()).select("broker_id", "manager_id")
    top = stats.join(teams, "broker_id").groupBy("manager_id").agg(_best_broker())
    return top.where(F.col("most_selling_broker").isNotNull())


def team_sizes(brokers: DataFrame) -> DataFrame:
    return brokers.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("team_size")
    )


def teams_stats(stats: DataFrame, brokers: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Team figures from broker figures, per manager_id (NULL manager is its own group) and ``group`` columns."""
    per_team = (
        stats.join(brokers.select("broker_id", "manager_id"), "broker_id", "left")
        .groupBy("manager_id", *group)
        .agg(
            F.sum("num_monthly_calls").alias("num_monthly_calls"),
            F.sum("num_monthly_sales").alias("num_monthly_sales"),
            F.sum("overall_customers_investment").alias("overall_customers_investment"),
            _best_broker(),
        )
    )
    return per_team.join(team_sizes(brokers), "manager_id", "left").select(
        "manager_id",
        *group,
        F.coalesce(F.col("team_size"), F.lit(0)).cast("long").alias("team_size"),
        "num_monthly_calls",
        "num_monthly_sales",
        "overall_customers_investment",
        F.when(F.col("manager_id").isNotNull(), F.col("most_selling_broker")).alias("most_selling_broker"),
    )


def inactive_brokers(brokers: DataFrame, last_month: DataFrame) -> DataFrame:
    active = last_month.select("broker_id").where(F.col("broker_id").isNotNull()).distinct()
    return brokers.join(active, "broker_id", "left_anti").select("broker_id", "name", "manager_id")
