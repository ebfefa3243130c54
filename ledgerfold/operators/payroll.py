"""Broker pay and company finance per month.

Amounts stay exact decimals through every sum; ``ledgerfold.plans`` casts
them to double on output, so partitioning cannot change anyone's pay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerfold.functions.money import money, rate
from ledgerfold.functions.text import calendar_month, utc_day
from ledgerfold.rates import DEFAULT_RATES, PayRates


def broker_commission(rates: PayRates = DEFAULT_RATES) -> Column:
    v = money("transaction_value_dollars")
    return F.when(
        F.col("stock_type") == rates.low_fee_stock_type, v * rate(rates.broker_rate_low_fee_type)
    ).otherwise(v * rate(rates.broker_rate_other_types))


def is_work_call() -> Column:
    """A no-sale call or an investor purchase; a day with only investor sales is no work day."""
    return F.col("transactiontype").isin(0, 1)


def brokers_work_days(calls: DataFrame) -> DataFrame:
    return (
        calls.where(is_work_call())
        .groupBy("broker_id", *calendar_month())
        .agg(F.count_distinct("date").alias("work_days"))
    )


def brokers_monthly_commission(calls: DataFrame, rates: PayRates = DEFAULT_RATES) -> DataFrame:
    return (
        calls.where(F.col("transactiontype") == 1)
        .groupBy("broker_id", *calendar_month())
        .agg(F.sum(broker_commission(rates)).alias("monthly_commission"))
    )


def commission_by_stock_type(calls: DataFrame, rates: PayRates = DEFAULT_RATES) -> DataFrame:
    return (
        calls.where(F.col("transactiontype") == 1)
        .groupBy("broker_id", *calendar_month(), "stock_type")
        .agg(F.sum(broker_commission(rates)).alias("commission"))
    )


def brokers_pay_parts(calls: DataFrame, rates: PayRates = DEFAULT_RATES) -> DataFrame:
    """broker_id, month, year, work_days, monthly_commission, salary in one aggregation.

    Work days and commission come from the same shuffle; a broker-month
    without any purchase gets no row, so no base pay either.
    """
    worked = calls.where(is_work_call() & F.col("broker_id").isNotNull())
    parts = worked.groupBy("broker_id", *calendar_month()).agg(*_pay_aggs(rates)).where("_has_purchase")
    return _with_salary(parts, rates).drop("_has_purchase")


def _pay_aggs(rates: PayRates, only: Column | None = None, suffix: str = "") -> list[Column]:
    """Work days, commission and whether there is a purchase, of the calls where ``only`` holds."""
    counts = F.lit(True) if only is None else only
    purchase = (F.col("transactiontype") == 1) & counts
    return [
        F.count_distinct(F.when(is_work_call() & counts, F.col("date"))).alias(f"work_days{suffix}"),
        F.sum(F.when(purchase, broker_commission(rates))).alias(f"monthly_commission{suffix}"),
        F.bool_or(purchase).alias(f"_has_purchase{suffix}"),
    ]


def _base_pay(work_days: str, rates: PayRates) -> Column:
    return (F.col(work_days).cast(DecimalType(20, 0)) * F.lit(rates.daily_base_pay)).cast(DecimalType(24, 2))


def back_pay(calls: DataFrame, rates: PayRates = DEFAULT_RATES) -> DataFrame:
    """What each broker's salary was when its month was closed, and what is still owed.

    A month closes when it ends: calls with ``logged_at`` in a later one were not known then. Both
    salaries come from one pass over the calls.
    """
    on_time = utc_day("logged_at") < F.add_months(F.trunc("date", "month"), 1)
    worked = calls.where(is_work_call() & F.col("broker_id").isNotNull())
    parts = worked.groupBy("broker_id", *calendar_month()).agg(*_pay_aggs(rates), *_pay_aggs(rates, on_time, "_then"))
    then = F.when(F.col("_has_purchase_then"), _base_pay("work_days_then", rates) + F.col("monthly_commission_then"))
    return (
        _with_salary(parts.where("_has_purchase"), rates)
        .withColumn("salary_at_close", then)
        .select(
            "broker_id",
            "month",
            "year",
            "salary",
            "salary_at_close",
            (F.col("salary") - F.coalesce("salary_at_close", F.lit(0))).alias("back_pay"),
        )
    )


def _with_salary(parts: DataFrame, rates: PayRates) -> DataFrame:
    return parts.withColumn("base_pay", _base_pay("work_days", rates)).withColumn("salary", F.col("base_pay") + F.col("monthly_commission"))


def brokers_monthly_salary(calls: DataFrame, rates: PayRates = DEFAULT_RATES) -> DataFrame:
    return brokers_pay_parts(calls, rates).select("broker_id", "month", "year", "salary")


def company_monthly_commissions(commissions: DataFrame) -> DataFrame:
    return commissions.groupBy(*calendar_month()).agg(F.sum("commission").alias("company_commission"))


def company_salary_expense(salaries: DataFrame) -> DataFrame:
    return salaries.groupBy("month", "year").agg(F.sum("salary").alias("company_expense"))


def company_finance(commissions: DataFrame, rates: PayRates = DEFAULT_RATES) -> DataFrame:
    """company_commission and company_expense of every month that paid a salary.

    ``commissions`` are all calls with the firm's commission, NULL where there was no trade. They
    are summed per broker and month once, for both figures, and then per month.
    """
    return total_finance(monthly_totals(commissions, rates), rates)


def monthly_totals(commissions: DataFrame, rates: PayRates = DEFAULT_RATES) -> DataFrame:
    """Per broker and month, what salaries, commissions and the company's finance need of all calls.

    ``commissions`` are all calls with the firm's commission, NULL where there was no trade.
    """
    return commissions.groupBy("broker_id", *calendar_month()).agg(
        *_pay_aggs(rates),
        F.sum("commission").alias("company_commission"),
        F.bool_or(F.col("transactiontype").isin(1, 2)).alias("_has_trade"),
    )


def total_salaries(totals: DataFrame, rates: PayRates = DEFAULT_RATES) -> DataFrame:
    paid = totals.where(F.col("_has_purchase") & F.col("broker_id").isNotNull())
    return _with_salary(paid, rates).select("broker_id", "month", "year", "salary")


def total_commissions(totals: DataFrame) -> DataFrame:
    return totals.where("_has_trade").groupBy("month", "year").agg(F.sum("company_commission").alias("company_commission"))


def total_finance(totals: DataFrame, rates: PayRates = DEFAULT_RATES) -> DataFrame:
    """What ``company_finance`` tells, from monthly totals."""
    paid = F.col("_has_purchase") & F.col("broker_id").isNotNull()
    return (
        _with_salary(totals, rates)
        .groupBy("month", "year")
        .agg(
            F.sum("company_commission").alias("company_commission"),
            F.sum(F.when(paid, F.col("salary"))).alias("company_expense"),
            F.bool_or(paid).alias("_paid"),
        )
        .where("_paid")
        .drop("_paid")
    )


def company_net_income(finance: DataFrame) -> DataFrame:
    return finance.select(
        "month", "year", (F.col("company_commission") - F.col("company_expense")).alias("company_net_income")
    )


def broker_salary_change(salaries: DataFrame) -> DataFrame:
    """Each salary row with the same broker's salary of the calendar month just before."""
    month_index = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("broker_id").orderBy("year", "month")
    prev_index = F.lag(month_index).over(w)
    prev_salary = F.lag("salary").over(w)
    return salaries.select(
        "broker_id",
        "month",
        "year",
        "salary",
        F.when(prev_index == month_index - 1, prev_salary).alias("previous_salary"),
    ).withColumn("change", F.col("salary") - F.col("previous_salary"))


def daily_company_commission(commissions: DataFrame) -> DataFrame:
    """Commission per call date with a month-to-date running total."""
    daily = commissions.groupBy("date").agg(
        F.coalesce(F.sum("commission"), F.lit(0)).alias("day_commission")
    )
    w = (
        Window.partitionBy(F.year("date"), F.month("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("day_commission").over(w))
