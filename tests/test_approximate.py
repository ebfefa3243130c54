"""Sketch-based summaries stay within their stated error against exact answers."""

import support

from ledgerfold.plans import jobs


def test_distinct_investors_within_five_percent(spark):
    folder = support.data_dir("sf0.001")
    est = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_distinct_investors(spark, folder).collect()}
    con = support.duck(folder)
    from ledgerfold.plans import reference_sql as ref

    exact_sql = (
        "SELECT broker_id, month, year, count(DISTINCT investor_id) AS n FROM ("
        + ref.FACT_CALL_SQL
        + ") f, LATERAL (SELECT CAST(month(f.date) AS INTEGER) AS month, CAST(year(f.date) AS INTEGER) AS year) GROUP BY ALL"
    )
    exact = {(r[0], r[1], r[2]): r[3] for r in con.sql(exact_sql).fetchall()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(5, 0.05 * n), k


def test_trade_value_quantiles_within_rank_error(spark):
    folder = support.data_dir("sf0.001")
    from ledgerfold.plans import reference_sql as ref

    con = support.duck(folder)
    rows = con.sql(
        "SELECT stock_type, CAST(month(date) AS INTEGER), CAST(year(date) AS INTEGER), transaction_value_dollars FROM ("
        + ref.TRANSACTIONS_FULL_INFO_SQL
        + ") WHERE transaction_value_dollars IS NOT NULL"
    ).fetchall()
    groups: dict = {}
    for t, m, y, v in rows:
        groups.setdefault((t, m, y), []).append(v)
    got = {(r[0], r[1], r[2]): r for r in jobs.approx_trade_value_quantiles(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k]["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            p = got[k][col]
            lo = sum(1 for v in values if v < p)
            hi = sum(1 for v in values if v <= p)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (k, col)
