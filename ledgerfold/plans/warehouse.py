"""Wires the raw feeds to every warehouse table as one lazy Spark plan.

``Warehouse`` builds each table on first use and keeps the DataFrame, so a
job that needs several tables shares their plans; Spark reuses identical
shuffles within one query. Nothing is computed until a job writes or returns
a result, except two scalars that fix key offsets (the largest past
investor number and the longest country name).
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators import calls, cleansing, dimensions, enrich, payroll, performance
from ledgerfold.rates import DEFAULT_RATES, PayRates
from ledgerfold.sources.feeds import Feeds


class Warehouse:
    """The brokerage warehouse derived from one set of raw feeds."""

    def __init__(self, feeds: Feeds, rates: PayRates = DEFAULT_RATES):
        self.feeds = feeds
        self.rates = rates

    def with_call_log(self, call_log: DataFrame) -> Warehouse:
        """The same warehouse over another call log."""
        return Warehouse(replace(self.feeds, call_log=call_log), self.rates)

    def use_prices(self, stored: DataFrame) -> None:
        """Take daily prices from their stored table from now on."""
        self._spots = (stored, self.spot_quarantine)

    def use_facts(self, stored: DataFrame) -> None:
        """Take call facts from their stored table from now on; it is partitioned by call_month."""
        self.fact_call = stored.drop("call_month")
        self.fact_rows = self.fact_call.drop("call_id")
        latest = stored.agg(F.max("call_month")).first()[0]
        self.last_month_facts = stored.where(F.col("call_month") == F.lit(latest)).drop("call_id", "call_month")
        # Stored facts cost little to read twice. So only trades are looked up, and other calls meet none of the shuffles.
        traded = F.col("transactiontype") != 0
        self.priced_calls = self._priced(self.fact_rows.where(traded)).unionByName(
            self.fact_rows.where(~traded), allowMissingColumns=True
        )

    def use_totals(self, stored: DataFrame) -> None:
        """Take salaries and the company's finance from stored ``monthly_totals`` from now on."""
        self.salaries = payroll.total_salaries(stored, self.rates)
        self.company_finance = payroll.total_finance(stored, self.rates)

    # ---------------------------------------------------------- stocks
    @cached_property
    def stock_type_keys(self) -> DataFrame:
        return dimensions.stock_type_keys(self.feeds.stocks)

    @property
    def stock_types(self) -> DataFrame:
        return self.stock_type_keys.select("st_id", "st_name")

    @cached_property
    def dim_stock(self) -> DataFrame:
        return dimensions.dim_stock(self.feeds.stocks, self.stock_type_keys)

    @cached_property
    def _spots(self) -> tuple[DataFrame, DataFrame]:
        return dimensions.dim_stock_spots(self.feeds.stock_prices, self.feeds.stocks)

    @property
    def dim_stock_spots(self) -> DataFrame:
        return self._spots[0]

    @property
    def spot_quarantine(self) -> DataFrame:
        return self._spots[1]

    # ---------------------------------------------------------- investors
    @cached_property
    def countries(self) -> DataFrame:
        return dimensions.countries(self.feeds.past_investors)

    @cached_property
    def email_providers(self) -> DataFrame:
        return dimensions.email_providers(self.feeds.past_investors)

    @cached_property
    def _investor_rows(self) -> tuple[DataFrame, DataFrame]:
        return dimensions.investor_rows(self.feeds.past_investors, self.feeds.new_investors, self.countries)

    @property
    def investor_rows(self) -> DataFrame:
        """Investors with country_id resolved, before the e-mail and phone rules."""
        return self._investor_rows[0]

    @property
    def investor_quarantine(self) -> DataFrame:
        return self._investor_rows[1]

    @cached_property
    def dim_investor(self) -> DataFrame:
        return dimensions.cleanse_investors(self.investor_rows, self.email_providers, self.countries)

    @cached_property
    def investor_currency(self) -> DataFrame:
        """investor_id, currency — needs only country resolution, not the e-mail and phone rules."""
        return enrich.investor_currency(self.investor_rows.select("investor_id", "country_id"), self.countries)

    @cached_property
    def state_matches(self) -> DataFrame:
        return dimensions.state_country_matches(self.feeds.new_investors.select("state"), self.countries)

    @cached_property
    def emails(self) -> DataFrame:
        return cleansing.distinct_emails(self.feeds.past_investors, self.feeds.new_investors)

    # ---------------------------------------------------------- rates, brokers
    @cached_property
    def _rates(self) -> tuple[DataFrame, DataFrame]:
        return dimensions.exchange_rates(self.feeds.fx_rates)

    @property
    def exchange_rates(self) -> DataFrame:
        return self._rates[0]

    @property
    def rate_quarantine(self) -> DataFrame:
        return self._rates[1]

    @cached_property
    def dim_manager(self) -> DataFrame:
        return dimensions.dim_manager(self.feeds.brokers)

    @cached_property
    def dim_broker(self) -> DataFrame:
        return dimensions.dim_broker(self.feeds.brokers)

    # ---------------------------------------------------------- calls
    @cached_property
    def parsed_calls(self) -> DataFrame:
        return calls.parse_call_log(self.feeds.call_log)

    @cached_property
    def call_failures(self) -> DataFrame:
        # Copies of a line fail alike, so only those of failing lines need to be dropped.
        return calls.distinct_lines(calls.validate_call_log(calls.dated_lines(self.feeds.call_log)))

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows without call_id (what every report needs)."""
        return self.facts_of(calls.valid_lines(self.parsed_calls))

    @cached_property
    def traded_lines(self) -> DataFrame:
        """Valid lines with a trade. Copies of a line are alike, so trades are picked before copies meet in a shuffle."""
        traded = calls.dated_lines(self.feeds.call_log).where("value is not null")
        return calls.distinct_lines(calls.valid_lines(traded))

    @cached_property
    def _numbered_lines(self) -> DataFrame:
        return calls.with_call_ids(calls.valid_lines(calls.dated_lines(self.feeds.call_log)), repeated=True)

    def facts_of(self, lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Facts of parsed ``lines``, with the lines' columns ``keep`` besides."""
        return calls.fact_rows(lines, self.feeds.brokers, self.feeds.stocks, self.dim_stock_spots, keep)

    @cached_property
    def fact_call(self) -> DataFrame:
        return self.facts_of(self._numbered_lines)

    def with_full_info(self, facts: DataFrame) -> DataFrame:
        return enrich.calls_full_info(facts, self.dim_broker, self.investor_currency, self.dim_stock)

    @cached_property
    def calls_full_info(self) -> DataFrame:
        """Enriched calls without call_id."""
        return self.with_full_info(self.fact_rows)

    @cached_property
    def typed_calls(self) -> DataFrame:
        """Calls with the stock's type: all that pay needs."""
        return enrich.with_stock_type(self.fact_rows, self.dim_stock)

    @cached_property
    def calls_full_info_with_ids(self) -> DataFrame:
        return self.with_full_info(self.fact_call)

    @cached_property
    def transactions(self) -> DataFrame:
        return enrich.transactions(self.calls_full_info)

    @cached_property
    def commissions(self) -> DataFrame:
        return enrich.with_company_commission(self.transactions, self.rates)

    # ---------------------------------------------------------- pay and finance
    @cached_property
    def pay_parts(self) -> DataFrame:
        return payroll.brokers_pay_parts(self.typed_calls, self.rates)

    def _priced(self, facts: DataFrame) -> DataFrame:
        known = enrich.with_stock_type(enrich.with_currency(facts, self.investor_currency), self.dim_stock)
        return enrich.with_company_commission(known, self.rates)

    @cached_property
    def priced_calls(self) -> DataFrame:
        """All calls with the firm's commission, NULL where there was no trade."""
        return self._priced(self.fact_rows)

    @property
    def monthly_totals(self) -> DataFrame:
        """Per broker and month, what salaries and the company's finance need, from one pass over the calls."""
        return payroll.monthly_totals(self.priced_calls, self.rates)

    @cached_property
    def salaries(self) -> DataFrame:
        return self.pay_parts.select("broker_id", "month", "year", "salary")

    @cached_property
    def company_commissions(self) -> DataFrame:
        return payroll.company_monthly_commissions(self.commissions)

    @cached_property
    def company_expense(self) -> DataFrame:
        return payroll.company_salary_expense(self.salaries)

    @cached_property
    def net_income(self) -> DataFrame:
        return payroll.company_net_income(self.company_finance)

    @cached_property
    def company_finance(self) -> DataFrame:
        """Monthly commission and salary expense, from one pass over the calls."""
        return payroll.total_finance(self.monthly_totals, self.rates)

    # ---------------------------------------------------------- performance
    @cached_property
    def last_month_facts(self) -> DataFrame:
        """Facts of the latest month, which is picked before copies are dropped and ids resolved."""
        log = self.feeds.call_log
        lines = calls.distinct_lines(calls.in_latest_month(calls.dated_lines(log), log))
        return self.facts_of(calls.valid_lines(lines))

    @cached_property
    def brokers_stats_last_month(self) -> DataFrame:
        return performance.brokers_stats(self.last_month_facts)

    @cached_property
    def teams_stats_last_month(self) -> DataFrame:
        return performance.teams_stats(self.brokers_stats_last_month, self.dim_broker)

    @cached_property
    def rated_transactions(self) -> DataFrame:
        return enrich.with_exchange_rate(self.transactions, self.exchange_rates)


def to_output(df: DataFrame) -> DataFrame:
    """Cast exact decimal amounts to double for the caller."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if f.dataType.typeName() == "decimal" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def register_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Register the warehouse tables and reports as temporary views; returns their names.

    The views are lazy: a query over them runs the plans they stand for,
    with filters and projections pushed down as for any DataFrame.
    """
    tables = {
        "stock_types": wh.stock_types,
        "transaction_types": dimensions.transaction_types(wh.feeds.call_log.sparkSession),
        "dim_stock": wh.dim_stock,
        "dim_stock_spots": wh.dim_stock_spots,
        "countries": wh.countries,
        "email_providers": wh.email_providers,
        "dim_investor": wh.dim_investor,
        "exchange_rates": wh.exchange_rates,
        "dim_manager": wh.dim_manager,
        "dim_broker": wh.dim_broker,
        "fact_call": to_output(wh.fact_call),
        "calls_full_info": to_output(wh.calls_full_info_with_ids),
        "transactions_full_info": to_output(enrich.transactions(wh.calls_full_info_with_ids)),
        "brokers_work_days": payroll.brokers_work_days(wh.fact_rows),
        "brokers_monthly_commission": to_output(payroll.brokers_monthly_commission(wh.typed_calls, wh.rates)),
        "brokers_monthly_salary": to_output(wh.salaries),
        "company_monthly_commissions": to_output(wh.company_commissions),
        "company_salary_expense": to_output(wh.company_expense),
        "company_net_income": to_output(wh.net_income),
        "brokers_stats_last_month": to_output(wh.brokers_stats_last_month),
        "teams_stats_last_month": to_output(wh.teams_stats_last_month),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in tables]


def warehouse_sql(wh: Warehouse, sql: str, args: dict | None = None) -> DataFrame:
    """Run Spark SQL over the warehouse views, with named parameters (``:name``) bound from ``args``."""
    spark = wh.feeds.call_log.sparkSession
    register_views(wh)
    return spark.sql(sql, args=args or {})
