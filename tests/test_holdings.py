"""Sales matched with purchases, compared with a queue of lots. The trades are made up for the test."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

from ledgerfold.operators.holdings import carried_prices, realised_gains

START = dt.date(2023, 1, 1)


def by_queue(trades: list[tuple], prices: dict) -> dict:
    lots, found = defaultdict(deque), {}
    for investor, stock, day, logged, line, kind, shares in sorted(trades, key=lambda t: (t[2], t[3], t[4])):
        price = prices.get((stock, day))
        if shares is None or not price:
            if kind == 2:
                found[line] = (None,) * 5
            continue
        queue = lots[investor, stock]
        if kind == 1:
            queue.append([Decimal(shares), price])
            continue
        matched = cost = Decimal(0)
        while queue and matched < shares:
            lot = queue[0]
            taken = min(lot[0], shares - matched)
            matched, cost, lot[0] = matched + taken, cost + taken * lot[1], lot[0] - taken
            if not lot[0]:
                queue.popleft()
        found[line] = shares, matched, cost, matched * price, matched * price - cost
    return found


def test_gains_equal_a_queue_of_lots(spark):
    chance = random.Random(11)
    prices = {(s, START + dt.timedelta(d)): Decimal(chance.randint(100, 9000)) / 100 for s in (1, 2) for d in range(40) if chance.random() < 0.9}
    trades = [
        (chance.randint(1, 4), chance.randint(1, 2), START + dt.timedelta(chance.randrange(40)), chance.randint(0, 5), line,
         chance.choice((1, 1, 2)), chance.choice((None, *range(1, 60))))
        for line in range(600)
    ]
    rows = [
        ("f", line, investor, stock, day, dt.datetime(2024, 1, 1, logged), kind,
         float(shares * prices[stock, day]) if shares and (stock, day) in prices else None)
        for investor, stock, day, logged, line, kind, shares in trades
    ]
    schema = (
        "source_file string, line_no long, investor_id long, stock_id long, date date, logged_at timestamp, "
        "transactiontype int, transaction_value_dollars double"
    )
    spots = spark.createDataFrame([(s, d, float(p)) for (s, d), p in prices.items()], "stock_id long, date date, value double")
    got = {row.line_no: tuple(row)[5:] for row in realised_gains(spark.createDataFrame(rows, schema), spots).collect()}
    assert got == by_queue(trades, prices)


def test_prices_are_carried_for_some_days(spark):
    rows = [(1, START, 5.0), (1, START + dt.timedelta(1), None), (1, START + dt.timedelta(3), 6.0), (2, START, None)]
    spots = spark.createDataFrame(rows, "stock_id long, date date, value double")
    got = sorted(((row.date - START).days, row.value, (row.price_date - START).days) for row in carried_prices(spots, 4).collect())
    assert got == [(0, 5.0, 0), (1, 5.0, 0), (2, 5.0, 0), (3, 6.0, 3), (4, 6.0, 3), (5, 6.0, 3), (6, 6.0, 3), (7, 6.0, 3)]
