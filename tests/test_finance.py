"""Pay, finance and team figures against values worked out by hand. The calls are made up for the tests."""

import datetime as dt

from ledgerfold.operators import calls, enrich, payroll, performance
from ledgerfold.plans.warehouse import to_output

MARCH, APRIL = dt.date(2023, 3, 6), dt.date(2023, 4, 3)
SCHEMA = "broker_id long, date date, transactiontype int, stock_type int, currency string, transaction_value_dollars double"
CALLS = [
    (1, MARCH, 1, 1, "Dollar", 1000.0),
    (1, MARCH, 0, None, "Dollar", None),
    (1, dt.date(2023, 3, 7), 2, 1, "Dollar", 500.0),  # an investor's sale makes no work day
    (2, MARCH, 1, 2, "Dollar", 100.0),
    (None, MARCH, 1, 1, "Dollar", 200.0),  # counts for the firm, but nobody is paid
    (2, APRIL, 2, 1, "Dollar", 300.0),  # nobody is paid in April
]


def test_company_finance_from_one_pass(spark):
    rows = spark.createDataFrame(CALLS, SCHEMA)
    priced = enrich.with_company_commission(rows)
    salaries = payroll.brokers_monthly_salary(rows)
    expense = {(r.year, r.month): r.company_expense for r in payroll.company_salary_expense(salaries).collect()}
    income = {(r.year, r.month): r.company_commission for r in payroll.company_monthly_commissions(priced).collect()}
    got = payroll.company_finance(priced).collect()
    assert [(r.month, r.year) for r in got] == [(3, 2023)]
    assert (got[0].company_commission, got[0].company_expense) == (income[2023, 3], expense[2023, 3])
    # One work day each, 1 % of 1000 and 50 % of 100.
    pay = {r.broker_id: float(r.salary - r.base_pay) for r in payroll.brokers_pay_parts(rows).collect()}
    assert pay == {1: 10.0, 2: 50.0}


def test_reports_from_monthly_totals(spark):
    rows = spark.createDataFrame(CALLS, SCHEMA)
    priced = enrich.with_company_commission(rows)
    totals = payroll.monthly_totals(priced)
    want = payroll.company_monthly_commissions(enrich.transactions(priced))
    assert sorted(map(tuple, payroll.total_commissions(totals).collect())) == sorted(map(tuple, want.collect()))
    salaries = payroll.brokers_monthly_salary(rows)
    assert sorted(map(tuple, payroll.total_salaries(totals).collect())) == sorted(map(tuple, salaries.collect()))
    assert payroll.total_finance(totals).collect() == payroll.company_finance(priced).collect()


def test_teams_add_up_their_brokers(spark):
    brokers = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "broker_id long, manager_id long")
    stats = performance.brokers_stats(spark.createDataFrame(CALLS[:5], SCHEMA))
    got = {r.manager_id: tuple(r)[1:] for r in to_output(performance.teams_stats(stats, brokers)).collect()}
    assert got == {1: (2, 4, 2, 1100.0, 1), None: (0, 1, 1, 200.0, None)}


def test_values_keep_every_digit(spark):
    values = {
        "0.0000004$": 0.0000004, "1234567890123456789012$": 1234567890123456789012.0, None: None,
        "-3": 0.0000375, "0.1234567": 0.1234567 * 0.0000125, "123456789012345678901234567890": 1.5432098626543210e24,
    }
    lines = [("f", i, text, 1, MARCH) for i, text in enumerate(values)]
    lines += [("f", 10, "0.1234567", 2, MARCH), ("f", 11, "200000000000000", 2, MARCH), ("f", 12, "1.5", 3, MARCH), ("f", 13, "1", 4, MARCH)]
    rows = spark.createDataFrame(lines, "source_file string, line_no long, value string, stock_id long, call_date date")
    prices = spark.createDataFrame(
        [(1, MARCH, 0.0000125), (2, MARCH, 1000.0), (3, MARCH, 12_000_000.0), (4, MARCH, None)], "stock_id long, date date, value double"
    )
    got = {r.line_no: r.transaction_value_dollars for r in calls.with_dollar_value(rows, prices).collect()}
    assert [got[i] for i in range(len(values))] == list(values.values())
    assert [got[i] for i in (10, 11, 12, 13)] == [123.4567, 2e17, 18_000_000.0, None]


def test_extreme_trades_stop_no_report(spark):
    rows = spark.createDataFrame([*CALLS, (1, MARCH, 1, 1, "Euro", 2e16), (3, MARCH, 1, 1, "Dollar", 1e300)], SCHEMA)
    pay = {r.broker_id: r.monthly_commission for r in to_output(payroll.brokers_pay_parts(rows)).collect()}
    assert pay == {1: 2e14 + 10, 2: 50.0, 3: None}
    finance = to_output(payroll.company_finance(enrich.with_company_commission(rows))).collect()
    assert finance[0].company_commission == 2e16 * 0.0125 + 1000 * 0.0025 + 500 * 0.0025 + 100 * 0.005 + 200 * 0.0025
