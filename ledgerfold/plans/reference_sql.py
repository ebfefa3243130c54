"""Reference SQL for the warehouse jobs, for DuckDB over the raw feeds.

Each constant states what one job returns, written independently of the
Spark plans: correlated subqueries where the jobs use joins, plain SQL
windows where they use distributed numbering. Tests run both and compare.
The feeds are expected as views named after them (``call_log``,
``brokers``, ...). Money is summed as DECIMAL, so totals are exact and only
the final cast to DOUBLE rounds.

Jobs whose answer is an estimate (approx_*) or depends on arrival order
(incremental loading, call ids given on arrival) have no constant here; their
tests compare against exact counts or against the batch load instead.
"""

from __future__ import annotations

_DAY = "'[0-9]{2}/[0-9]{2}/[0-9]{4}'"


def _day(text: str) -> str:
    """A dd/MM/yyyy text as DATE, NULL unless a real date in exactly that form."""
    return f"CASE WHEN regexp_full_match({text}, {_DAY}) THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END"


def _provider(e: str) -> str:
    """The e-mail provider rule: text after the first '@', less a four-character suffix, cut to 20."""
    n = f"(length(rtrim({e})) - instr({e}, '@') - 4)"
    return f"(CASE WHEN {n} <= 0 THEN '' ELSE substring(lower(substring({e}, instr({e}, '@') + 1, {n})), 1, 20) END)"


def _text(x: str, suffix: str) -> str:
    """Six significant digits, half away from zero, three-digit exponent, plus a sign.

    printf rounds the binary value; the tiny upward nudge makes exact decimal
    ties round away from zero as the reports require.
    """
    g = f"printf('%.6g', CAST({x} AS DOUBLE) * (1 + 1e-14))"
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE regexp_replace({g}, 'e([+-])([0-9][0-9])$', 'e\\10\\2') || '{suffix}' END)"


def _month(d: str) -> str:
    return f"CAST(month({d}) AS INTEGER)"


def _year(d: str) -> str:
    return f"CAST(year({d}) AS INTEGER)"


# name -> (dependencies, body); listed so that every CTE follows its dependencies.
_CTES: dict[str, tuple[tuple[str, ...], str]] = {}


def _cte(name: str, deps: tuple[str, ...], body: str) -> None:
    _CTES[name] = (deps, body)


def _query(body: str, *roots: str) -> str:
    needed: set[str] = set()

    def visit(n: str) -> None:
        if n not in needed:
            needed.add(n)
            for d in _CTES[n][0]:
                visit(d)

    for r in roots:
        visit(r)
    parts = [f"{n} AS ({_CTES[n][1]})" for n in _CTES if n in needed]
    return ("WITH " + ",\n".join(parts) + "\n" if parts else "") + body


# ------------------------------------------------------------------ call lines
_cte(
    "parsed",
    (),
    f"""SELECT source_file, line_no, broker, {_day('call_text')} AS call_date, stock, value, iid, month, logged_at, call_text
    FROM (SELECT DISTINCT source_file, line_no, broker, call_date AS call_text, stock, value, iid, month, logged_at
          FROM call_log)""",
)
_cte(
    "valid",
    ("parsed",),
    "SELECT * FROM parsed WHERE call_date IS NOT NULL "
    "AND (value IS NULL OR regexp_full_match(value, '-?[0-9]+([.][0-9]+)?[$]?'))",
)
_cte(
    "broker_names",
    (),
    "SELECT lower(rtrim(name)) AS k, CASE WHEN count(*) = 1 THEN min(num) END AS num FROM brokers GROUP BY 1",
)
_cte(
    "stock_names",
    (),
    "SELECT lower(rtrim(name)) AS k, CASE WHEN count(*) = 1 THEN min(num) END AS num FROM stocks GROUP BY 1",
)
_cte(
    "resolved_all",
    ("parsed", "broker_names", "stock_names"),
    """SELECT p.*,
      CASE WHEN regexp_full_match(trim(p.broker), '[0-9]+') THEN TRY_CAST(trim(p.broker) AS BIGINT)
           ELSE (SELECT b.num FROM broker_names b WHERE b.k = lower(trim(p.broker))) END AS broker_id,
      CASE WHEN p.value IS NULL THEN NULL
           WHEN regexp_full_match(trim(p.stock), '[0-9]+') THEN TRY_CAST(trim(p.stock) AS BIGINT)
           ELSE (SELECT s.num FROM stock_names s WHERE s.k = lower(trim(p.stock))) END AS stock_id,
      CAST(CASE WHEN p.value IS NULL THEN 0 WHEN p.value LIKE '-%' THEN 2 ELSE 1 END AS INTEGER) AS transactiontype,
      TRY_CAST(rtrim(ltrim(p.value, '-'), '$') AS DECIMAL(30,12)) AS amount
    FROM parsed p""",
)
_cte(
    "resolved",
    ("resolved_all", "valid"),
    "SELECT * FROM resolved_all r WHERE EXISTS "
    "(SELECT 1 FROM valid v WHERE v.source_file = r.source_file AND v.line_no = r.line_no)",
)

# ------------------------------------------------------------------ stocks and prices
_cte(
    "spots",
    (),
    f"""SELECT num AS stock_id, d AS date, max(value) AS value
    FROM (SELECT DISTINCT num, {_day('time')} AS d, value FROM stock_prices)
    WHERE d IS NOT NULL AND num IN (SELECT num FROM stocks)
    GROUP BY num, d HAVING count(*) = 1""",
)
_cte(
    "stock_types",
    (),
    """SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS st_id, k, st_name
    FROM (SELECT lower(rtrim(type)) AS k, min(type) AS st_name FROM stocks WHERE type IS NOT NULL GROUP BY 1)""",
)
_cte(
    "dim_stock",
    ("stock_types",),
    "SELECT num AS stock_id, name, (SELECT t.st_id FROM stock_types t WHERE t.k = lower(rtrim(s.type))) AS stock_type "
    "FROM stocks s",
)

# ------------------------------------------------------------------ the fact
_cte(
    "fact",
    ("resolved", "spots"),
    """SELECT source_file, line_no, broker_id, iid AS investor_id, call_date AS date, transactiontype, stock_id,
      CASE WHEN value IS NULL THEN NULL
           WHEN value LIKE '%$' THEN amount
           ELSE CAST(CAST(amount AS DECIMAL(20,8)) * (SELECT CAST(p.value AS DECIMAL(18,8)) FROM spots p
                               WHERE p.stock_id = r.stock_id AND p.date = r.call_date) AS DECIMAL(30,12)) END AS v
    FROM resolved r""",
)
_cte("fact_ids", ("fact",), "SELECT row_number() OVER (ORDER BY source_file, line_no) AS call_id, * FROM fact")

# ------------------------------------------------------------------ investors
_cte(
    "countries",
    (),
    """SELECT CAST(row_number() OVER (ORDER BY country_name, country_curr, country_areacode) AS INTEGER) AS country_id,
           country_name, country_curr, country_areacode
    FROM (SELECT DISTINCT state AS country_name, cur AS country_curr,
                 TRY_CAST(split_part(phone, '-', 1) AS INTEGER) AS country_areacode
          FROM past_investors
          WHERE contains(phone, '-') AND regexp_full_match(split_part(phone, '-', 1), '[0-9]+'))
    WHERE country_areacode IS NOT NULL""",
)
_cte(
    "investors",
    ("countries",),
    """SELECT num AS investor_id, name, email,
           (SELECT min(c.country_id) FROM countries c WHERE lower(rtrim(c.country_name)) = lower(rtrim(p.state))) AS country_id,
           phone, annual_salary
    FROM (SELECT * FROM (SELECT DISTINCT num, name, email, state, cur, phone, annual_salary FROM past_investors)
          QUALIFY count(*) OVER (PARTITION BY num) = 1) p
    UNION ALL
    SELECT (SELECT max(num) FROM past_investors)
             + row_number() OVER (ORDER BY investor_name NULLS FIRST, email NULLS FIRST, state NULLS FIRST,
                                           income NULLS FIRST, phone NULLS FIRST) AS investor_id,
           investor_name AS name, email,
           (SELECT CASE WHEN count(DISTINCT c.country_name) = 1 THEN min(c.country_id) END
            FROM countries c WHERE contains(lower(n.state), lower(c.country_name))) AS country_id,
           phone, income AS annual_salary
    FROM new_investors n""",
)
_cte(
    "providers",
    (),
    f"""SELECT CAST(row_number() OVER (ORDER BY p) AS INTEGER) AS supplier_id, p AS suppliername
    FROM (SELECT DISTINCT {_provider('email')} AS p FROM past_investors WHERE email IS NOT NULL)
    WHERE p <> ''""",
)
_cte(
    "emails",
    (),
    "SELECT email FROM past_investors WHERE email IS NOT NULL UNION SELECT email FROM new_investors WHERE email IS NOT NULL",
)


def _cleaned(e: str) -> str:
    return f"(CASE WHEN {_provider(e)} IN (SELECT suppliername FROM providers) THEN {e} END)"


def _normalized(e: str) -> str:
    p = _provider(e)
    return f"(CASE WHEN {p} = '' THEN {e} ELSE regexp_replace({e}, '(?i)' || regexp_escape({p}), {p}, 'g') END)"


def _repaired(phone: str, country_id: str) -> str:
    code = f"(SELECT CAST(c.country_areacode AS VARCHAR) FROM countries c WHERE c.country_id = {country_id})"
    prefix = f"split_part({phone}, '-', 1)"
    return f"""(CASE WHEN {phone} IS NULL THEN NULL
        WHEN NOT contains({phone}, '-') THEN {code} || '-' || {phone}
        WHEN NOT regexp_full_match({prefix}, '[0-9]+')
             OR NOT EXISTS (SELECT 1 FROM countries k WHERE k.country_areacode = TRY_CAST({prefix} AS BIGINT))
          THEN {code} || substring({phone}, instr({phone}, '-'))
        ELSE {phone} END)"""


_cte(
    "investor_currency",
    ("investors", "countries"),
    "SELECT i.investor_id, c.country_curr AS currency FROM investors i LEFT JOIN countries c ON c.country_id = i.country_id",
)

# ------------------------------------------------------------------ enriched calls
_cte(
    "cfi",
    ("fact_ids", "investor_currency", "dim_stock"),
    """SELECT f.*,
      (SELECT b.managerid FROM brokers b WHERE b.num = f.broker_id) AS manager_id,
      (SELECT ic.currency FROM investor_currency ic WHERE ic.investor_id = f.investor_id) AS currency,
      (SELECT d.stock_type FROM dim_stock d WHERE d.stock_id = f.stock_id) AS stock_type
    FROM fact_ids f""",
)
_cte(
    "commission",
    ("cfi",),
    """SELECT *, v * (CASE WHEN stock_type = 1 THEN 0.0025 ELSE 0.005 END)
                + v * (CASE WHEN currency = 'Shekel' THEN 0.02 WHEN currency = 'Euro' THEN 0.01 ELSE 0 END) AS commission
    FROM cfi WHERE transactiontype IN (1, 2)""",
)
_cte(
    "rates",
    (),
    f"""SELECT d AS er_date, max(s_to_d) AS s_to_d, max(e_to_d) AS e_to_d
    FROM (SELECT DISTINCT {_day('date')} AS d, s_to_d, e_to_d FROM fx_rates)
    WHERE d IS NOT NULL GROUP BY d HAVING count(*) = 1""",
)
_cte(
    "rated",
    ("cfi", "rates"),
    """SELECT c.*, CASE WHEN r.er_date IS NULL THEN NULL WHEN c.currency = 'Euro' THEN r.e_to_d
                        WHEN c.currency = 'Shekel' THEN r.s_to_d ELSE 1 END AS exchange_rate
    FROM cfi c LEFT JOIN rates r ON r.er_date = c.date""",
)

# ------------------------------------------------------------------ pay and finance
_cte(
    "work_days",
    ("cfi",),
    f"""SELECT broker_id, {_month('date')} AS month, {_year('date')} AS year, count(DISTINCT date) AS work_days
    FROM cfi WHERE transactiontype IN (0, 1) GROUP BY ALL""",
)
_cte(
    "broker_commission",
    ("cfi",),
    f"""SELECT broker_id, {_month('date')} AS month, {_year('date')} AS year,
           sum(v * CASE WHEN stock_type = 1 THEN 0.01 ELSE 0.5 END) AS monthly_commission
    FROM cfi WHERE transactiontype = 1 GROUP BY ALL""",
)
_cte(
    "salaries",
    ("work_days", "broker_commission"),
    """SELECT w.broker_id, w.month, w.year, w.work_days, c.monthly_commission,
           100 * w.work_days + c.monthly_commission AS salary
    FROM work_days w JOIN broker_commission c
      ON c.broker_id = w.broker_id AND c.month = w.month AND c.year = w.year""",
)
_cte(
    "company_commissions",
    ("commission",),
    f"SELECT {_month('date')} AS month, {_year('date')} AS year, sum(commission) AS company_commission "
    "FROM commission GROUP BY ALL",
)
_cte(
    "company_expense",
    ("salaries",),
    "SELECT month, year, sum(salary) AS company_expense FROM salaries GROUP BY ALL",
)
_cte(
    "net_income",
    ("company_commissions", "company_expense"),
    """SELECT c.month, c.year, c.company_commission, e.company_expense,
           c.company_commission - e.company_expense AS company_net_income
    FROM company_commissions c JOIN company_expense e ON e.month = c.month AND e.year = c.year""",
)
_cte(
    "daily_commission",
    ("commission",),
    "SELECT date, coalesce(sum(commission), 0) AS day_commission FROM commission GROUP BY date",
)

# ------------------------------------------------------------------ performance
_cte(
    "last_calls",
    ("cfi",),
    "SELECT * FROM cfi WHERE year(date) = (SELECT year(max(date)) FROM cfi) "
    "AND month(date) = (SELECT month(max(date)) FROM cfi)",
)
_STATS = """count(*) AS num_monthly_calls,
      count(*) FILTER (WHERE transactiontype = 1) AS num_monthly_sales,
      coalesce(max(date) FILTER (WHERE transactiontype = 1), DATE '1751-01-01') AS last_sale,
      sum(CASE WHEN transactiontype = 1 THEN v ELSE 0 END) AS inv,
      max(CASE WHEN transactiontype = 1 THEN v ELSE 0 END) AS max_inv"""
_cte("broker_stats", ("last_calls",), f"SELECT broker_id, {_STATS} FROM last_calls GROUP BY broker_id")
_cte(
    "broker_month_stats",
    ("cfi",),
    f"SELECT broker_id, {_month('date')} AS month, {_year('date')} AS year, {_STATS} FROM cfi GROUP BY ALL",
)
_cte(
    "top_broker",
    ("broker_stats",),
    """SELECT b.managerid AS manager_id, min(s.broker_id) AS most_selling_broker
    FROM broker_stats s JOIN brokers b ON b.num = s.broker_id
    WHERE b.managerid IS NOT NULL AND s.inv IS NOT NULL
      AND s.inv = (SELECT max(s2.inv) FROM broker_stats s2 JOIN brokers b2 ON b2.num = s2.broker_id
                   WHERE b2.managerid = b.managerid)
    GROUP BY b.managerid""",
)
_TEAM = """count(*) AS num_monthly_calls,
      count(*) FILTER (WHERE transactiontype = 1) AS num_monthly_sales,
      sum(CASE WHEN transactiontype = 1 THEN v ELSE 0 END) AS inv"""
_TEAM_SIZE = (
    "CAST(CASE WHEN a.manager_id IS NULL THEN 0 "
    "ELSE (SELECT count(*) FROM brokers b WHERE b.managerid = a.manager_id) END AS BIGINT) AS team_size"
)
_cte(
    "team_stats",
    ("last_calls", "top_broker"),
    f"""SELECT a.manager_id, {_TEAM_SIZE}, a.num_monthly_calls, a.num_monthly_sales, a.inv, t.most_selling_broker
    FROM (SELECT manager_id, {_TEAM} FROM last_calls GROUP BY manager_id) a
    LEFT JOIN top_broker t ON t.manager_id = a.manager_id""",
)


def _team_report(manager_id: int) -> str:
    return _query(
        f"""SELECT s.broker_id, b.name, s.num_monthly_calls, s.num_monthly_sales,
           {_text('CAST(s.num_monthly_sales AS DOUBLE) / s.num_monthly_calls * 100', '%')} AS percent_of_sales,
           s.last_sale, {_text('s.inv', '$')} AS overall_customers_investment, {_text('s.max_inv', '$')} AS max_investment
    FROM broker_stats s JOIN brokers b ON b.num = s.broker_id
    WHERE b.managerid = {int(manager_id)}
    ORDER BY s.inv DESC NULLS LAST, s.broker_id""",
        "broker_stats",
    )


# ====================================================================== the queries

EMAIL_PROVIDER_SQL = _query(f"SELECT email, {_provider('email')} AS provider FROM emails", "emails")

NULL_INVALID_EMAILS_SQL = _query(f"SELECT email, {_cleaned('email')} AS cleaned_email FROM emails", "emails", "providers")

REJECTED_EMAILS_SQL = _query(
    f"""SELECT 'past' AS source, name, email, {_provider('email')} AS provider FROM past_investors
    WHERE email IS NOT NULL AND {_cleaned('email')} IS NULL
    UNION ALL
    SELECT 'new' AS source, investor_name AS name, email, {_provider('email')} AS provider FROM new_investors
    WHERE email IS NOT NULL AND {_cleaned('email')} IS NULL""",
    "providers",
)

NORMALIZE_EMAIL_CASE_SQL = _query(f"SELECT email, {_normalized('email')} AS normalized_email FROM emails", "emails")

REPAIR_PHONE_CODES_SQL = _query(
    f"""SELECT DISTINCT i.phone, i.country_id, {_repaired('i.phone', 'i.country_id')} AS repaired_phone
    FROM investors i WHERE i.phone IS NOT NULL""",
    "investors",
    "countries",
)

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'brokers' AS table_name, coalesce(CAST(num AS VARCHAR), 'NULL') AS key_text, count(*) AS n_rows
FROM brokers GROUP BY num HAVING count(*) > 1 OR num IS NULL
UNION ALL
SELECT 'stocks', coalesce(CAST(num AS VARCHAR), 'NULL'), count(*)
FROM stocks GROUP BY num HAVING count(*) > 1 OR num IS NULL
UNION ALL
SELECT 'stock_prices', coalesce(CAST(num AS VARCHAR), 'NULL') || '|' || coalesce(time, 'NULL'), count(*)
FROM stock_prices GROUP BY num, time HAVING count(*) > 1 OR num IS NULL OR time IS NULL
UNION ALL
SELECT 'fx_rates', coalesce(date, 'NULL'), count(*)
FROM fx_rates GROUP BY date HAVING count(*) > 1 OR date IS NULL
UNION ALL
SELECT 'past_investors', coalesce(CAST(num AS VARCHAR), 'NULL'), count(*)
FROM past_investors GROUP BY num HAVING count(*) > 1 OR num IS NULL
"""

FOREIGN_KEY_ORPHANS_SQL = _query(
    """SELECT 'broker_id' AS ref, broker_id AS value, count(*) AS n_rows FROM fact
    WHERE broker_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brokers b WHERE b.num = fact.broker_id) GROUP BY broker_id
    UNION ALL
    SELECT 'investor_id', investor_id, count(*) FROM fact
    WHERE investor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM investors i WHERE i.investor_id = fact.investor_id)
    GROUP BY investor_id
    UNION ALL
    SELECT 'stock_id', stock_id, count(*) FROM fact
    WHERE stock_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks s WHERE s.num = fact.stock_id) GROUP BY stock_id""",
    "fact",
    "investors",
)

_WIDTHS = [
    ("brokers", "name", 50),
    ("stocks", "name", 50),
    ("stocks", "type", 50),
    ("past_investors", "name", 50),
    ("past_investors", "email", 100),
    ("past_investors", "phone", 50),
    ("past_investors", "state", 50),
    ("past_investors", "cur", 20),
    ("new_investors", "investor_name", 50),
    ("new_investors", "email", 100),
    ("new_investors", "phone", 50),
]
COLUMN_WIDTH_VIOLATIONS_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {w}) AS n_rows, "
        f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}"
        for t, c, w in _WIDTHS
    )
    + "\n) WHERE n_rows > 0"
)

AMBIGUOUS_LOOKUPS_SQL = _query(
    """SELECT 'broker' AS lookup, t.broker AS value, count(*) AS n_matches
    FROM (SELECT DISTINCT broker FROM call_log WHERE broker IS NOT NULL
          AND NOT regexp_full_match(trim(broker), '[0-9]+')) t
    JOIN brokers b ON lower(rtrim(b.name)) = lower(trim(t.broker))
    GROUP BY t.broker HAVING count(*) >= 2
    UNION ALL
    SELECT 'stock', t.stock, count(*)
    FROM (SELECT DISTINCT stock FROM call_log WHERE value IS NOT NULL AND stock IS NOT NULL
          AND NOT regexp_full_match(trim(stock), '[0-9]+')) t
    JOIN stocks s ON lower(rtrim(s.name)) = lower(trim(t.stock))
    GROUP BY t.stock HAVING count(*) >= 2
    UNION ALL
    SELECT 'country', s.state, count(DISTINCT c.country_name)
    FROM (SELECT DISTINCT state FROM new_investors WHERE state IS NOT NULL) s
    JOIN countries c ON contains(lower(s.state), lower(c.country_name))
    GROUP BY s.state HAVING count(DISTINCT c.country_name) >= 2""",
    "countries",
)

STOCK_TYPES_SQL = _query("SELECT st_id, st_name FROM stock_types", "stock_types")

DIM_STOCK_SQL = _query("SELECT stock_id, name, stock_type FROM dim_stock", "dim_stock")

DIM_STOCK_SPOTS_SQL = _query("SELECT stock_id, date, value FROM spots", "spots")

COUNTRIES_SQL = _query("SELECT * FROM countries", "countries")

EMAIL_PROVIDERS_SQL = _query("SELECT * FROM providers", "providers")

DIM_INVESTOR_SQL = _query(
    f"""SELECT i.investor_id, i.name, {_normalized(_cleaned('i.email'))} AS email, i.country_id,
           {_repaired('i.phone', 'i.country_id')} AS phone, i.annual_salary
    FROM investors i""",
    "investors",
    "providers",
    "countries",
)

EXCHANGE_RATES_SQL = _query("SELECT er_date, s_to_d, e_to_d FROM rates", "rates")

DIM_MANAGER_SQL = f"""SELECT num AS manager_id, name, {_day('bdate')} AS bdate FROM brokers b
WHERE EXISTS (SELECT 1 FROM brokers m WHERE m.managerid = b.num)"""

DIM_BROKER_SQL = f"SELECT num AS broker_id, name, {_day('bdate')} AS bdate, managerid AS manager_id FROM brokers"

PARSED_CALL_LOG_SQL = _query(
    "SELECT source_file, line_no, broker, call_date, stock, value, iid, month, logged_at FROM parsed", "parsed"
)

CALL_LINE_FAILURES_SQL = _query(
    """SELECT source_file, line_no, CASE WHEN call_date IS NULL THEN 'bad_date' ELSE 'bad_value' END AS reason
    FROM parsed p WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.source_file = p.source_file AND v.line_no = p.line_no)""",
    "parsed",
    "valid",
)

BROKER_IDS_SQL = _query("SELECT source_file, line_no, broker_id FROM resolved_all", "resolved_all")

TRANSACTION_TYPES_SQL = _query("SELECT source_file, line_no, transactiontype FROM resolved_all", "resolved_all")

STOCK_IDS_SQL = _query("SELECT source_file, line_no, stock_id FROM resolved_all", "resolved_all")

CALL_VALUES_SQL = _query(
    "SELECT source_file, line_no, CAST(v AS DOUBLE) AS transaction_value_dollars FROM fact", "fact"
)

FACT_CALL_SQL = _query(
    """SELECT call_id, source_file, line_no, broker_id, investor_id, date, transactiontype, stock_id,
           CAST(v AS DOUBLE) AS transaction_value_dollars FROM fact_ids""",
    "fact_ids",
)

_CFI_COLUMNS = """call_id, source_file, line_no, broker_id, manager_id, investor_id, currency, date, transactiontype,
    stock_id, stock_type, CAST(v AS DOUBLE) AS transaction_value_dollars"""

CALLS_FULL_INFO_SQL = _query(f"SELECT {_CFI_COLUMNS} FROM cfi", "cfi")

TRANSACTIONS_FULL_INFO_SQL = _query(f"SELECT {_CFI_COLUMNS} FROM cfi WHERE transactiontype IN (1, 2)", "cfi")

EXCHANGE_RATE_PER_CALL_SQL = _query("SELECT source_file, line_no, currency, exchange_rate FROM rated", "rated")

SPOT_PRICE_PER_CALL_SQL = _query(
    """SELECT source_file, line_no, stock_id, date,
           (SELECT p.value FROM spots p WHERE p.stock_id = f.stock_id AND p.date = f.date) AS spot_price
    FROM fact f WHERE stock_id IS NOT NULL""",
    "fact",
    "spots",
)

COMPANY_COMMISSION_PER_TRADE_SQL = _query(
    "SELECT source_file, line_no, date, CAST(commission AS DOUBLE) AS commission FROM commission", "commission"
)

BROKERS_WORK_DAYS_SQL = _query("SELECT broker_id, month, year, work_days FROM work_days", "work_days")

BROKERS_MONTHLY_COMMISSION_SQL = _query(
    "SELECT broker_id, month, year, CAST(monthly_commission AS DOUBLE) AS monthly_commission FROM broker_commission",
    "broker_commission",
)

BROKERS_MONTHLY_SALARY_SQL = _query(
    "SELECT broker_id, month, year, CAST(salary AS DOUBLE) AS salary FROM salaries", "salaries"
)

COMPANY_MONTHLY_COMMISSIONS_SQL = _query(
    "SELECT month, year, CAST(company_commission AS DOUBLE) AS company_commission FROM company_commissions",
    "company_commissions",
)

COMPANY_SALARY_EXPENSE_SQL = _query(
    "SELECT month, year, CAST(company_expense AS DOUBLE) AS company_expense FROM company_expense", "company_expense"
)

COMPANY_NET_INCOME_SQL = _query(
    "SELECT month, year, CAST(company_net_income AS DOUBLE) AS company_net_income FROM net_income", "net_income"
)

NET_INCOME_TEXT_SQL = _query(
    f"SELECT month, year, {_text('company_net_income', '$')} AS net_income_text FROM net_income", "net_income"
)

TRADES_MISSING_PRICE_SQL = _query(
    """SELECT source_file, line_no, stock_id, date,
           CASE WHEN stock_id IS NULL THEN 'unresolved_stock'
                WHEN NOT EXISTS (SELECT 1 FROM stocks s WHERE s.num = f.stock_id) THEN 'unknown_stock'
                ELSE 'no_price' END AS reason
    FROM fact f WHERE transactiontype IN (1, 2) AND v IS NULL""",
    "fact",
)

DUPLICATE_CALL_LINES_SQL = _query(
    """SELECT broker, call_text AS call_date, stock, value, iid, count(*) AS n_lines
    FROM parsed GROUP BY broker, call_text, stock, value, iid HAVING count(*) >= 2""",
    "parsed",
)

LATE_CALL_LINES_SQL = _query(
    """SELECT source_file, line_no, call_date, month,
           CAST(CAST(timezone('UTC', logged_at) AS DATE) - call_date AS INTEGER) AS days_late
    FROM parsed WHERE call_date IS NOT NULL AND month <> month(call_date)""",
    "parsed",
)

PRICE_GAPS_SQL = _query(
    """SELECT r.stock_id, CAST(g.d AS DATE) AS date
    FROM (SELECT stock_id, min(date) AS lo, max(date) AS hi FROM spots GROUP BY stock_id) r,
         LATERAL (SELECT unnest(generate_series(CAST(r.lo AS TIMESTAMP), CAST(r.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
    WHERE CAST(g.d AS DATE) > r.lo AND CAST(g.d AS DATE) < r.hi
      AND NOT EXISTS (SELECT 1 FROM spots s WHERE s.stock_id = r.stock_id AND s.date = CAST(g.d AS DATE))""",
    "spots",
)

FX_RATE_GAPS_SQL = _query(
    """SELECT date, count(*) AS n_calls FROM fact
    WHERE NOT EXISTS (SELECT 1 FROM rates r WHERE r.er_date = fact.date) GROUP BY date""",
    "fact",
    "rates",
)

INACTIVE_BROKERS_SQL = _query(
    """SELECT num AS broker_id, name, managerid AS manager_id FROM brokers b
    WHERE NOT EXISTS (SELECT 1 FROM last_calls l WHERE l.broker_id = b.num)""",
    "last_calls",
)

LAST_MONTH_CALLS_SQL = _query(f"SELECT {_CFI_COLUMNS} FROM last_calls", "last_calls")

BROKERS_STATS_LAST_MONTH_SQL = _query(
    """SELECT broker_id, num_monthly_calls, num_monthly_sales, last_sale,
           CAST(inv AS DOUBLE) AS overall_customers_investment, CAST(max_inv AS DOUBLE) AS max_investment
    FROM broker_stats""",
    "broker_stats",
)

TOP_BROKER_PER_TEAM_SQL = _query("SELECT manager_id, most_selling_broker FROM top_broker", "top_broker")

TEAMS_STATS_LAST_MONTH_SQL = _query(
    """SELECT manager_id, team_size, num_monthly_calls, num_monthly_sales,
           CAST(inv AS DOUBLE) AS overall_customers_investment, most_selling_broker FROM team_stats""",
    "team_stats",
)

TEAM_REPORT_SQL = _team_report(1001)

MART_BOOKKEEPING_SQL = _query(
    f"""SELECT s.broker_id, b.name AS broker_name, s.month, s.year, {_text('s.salary', '$')} AS salary
    FROM salaries s JOIN brokers b ON b.num = s.broker_id""",
    "salaries",
)

MART_CFO_SQL = _query(
    f"""SELECT month, year, {_text('company_commission', '$')} AS commissions,
           {_text('company_expense', '$')} AS expense_on_salaries, {_text('company_net_income', '$')} AS net_income
    FROM net_income""",
    "net_income",
)

MART_MANAGER_SQL = (
    "SELECT broker_id, name AS broker_name, num_monthly_calls, num_monthly_sales, percent_of_sales AS percentage_of_sales, "
    "last_sale, overall_customers_investment, max_investment FROM (" + TEAM_REPORT_SQL + ")"
)

MART_CEO_SQL = _query(
    f"""SELECT t.manager_id,
           (SELECT m.name FROM brokers m WHERE m.num = t.manager_id
              AND EXISTS (SELECT 1 FROM brokers x WHERE x.managerid = m.num)) AS manager_name,
           t.team_size, t.num_monthly_calls, t.num_monthly_sales,
           {_text('CAST(t.num_monthly_sales AS DOUBLE) / t.num_monthly_calls * 100', '%')} AS percentage_of_sales,
           {_text('t.inv', '$')} AS overall_customers_investment,
           t.most_selling_broker AS most_selling_broker_id,
           (SELECT b.name FROM brokers b WHERE b.num = t.most_selling_broker) AS most_selling_broker_name
    FROM team_stats t WHERE t.manager_id IS NOT NULL""",
    "team_stats",
)

BROKERS_MONTHLY_STATS_SQL = _query(
    """SELECT broker_id, month, year, num_monthly_calls, num_monthly_sales, last_sale,
           CAST(inv AS DOUBLE) AS overall_customers_investment, CAST(max_inv AS DOUBLE) AS max_investment
    FROM broker_month_stats""",
    "broker_month_stats",
)

TEAMS_MONTHLY_STATS_SQL = _query(
    f"""SELECT a.manager_id, a.month, a.year, {_TEAM_SIZE}, a.num_monthly_calls, a.num_monthly_sales,
           CAST(a.inv AS DOUBLE) AS overall_customers_investment,
           (SELECT min(s.broker_id) FROM broker_month_stats s JOIN brokers b ON b.num = s.broker_id
            WHERE b.managerid = a.manager_id AND s.month = a.month AND s.year = a.year AND s.inv IS NOT NULL
              AND s.inv = (SELECT max(s2.inv) FROM broker_month_stats s2 JOIN brokers b2 ON b2.num = s2.broker_id
                           WHERE b2.managerid = a.manager_id AND s2.month = a.month AND s2.year = a.year))
             AS most_selling_broker
    FROM (SELECT manager_id, {_month('date')} AS month, {_year('date')} AS year, {_TEAM}
          FROM cfi GROUP BY ALL) a""",
    "cfi",
    "broker_month_stats",
)

BROKER_PAYSLIP_SQL = _query(
    """SELECT s.broker_id, (SELECT b.name FROM brokers b WHERE b.num = s.broker_id) AS broker_name, s.month, s.year,
           s.work_days, CAST(100 * s.work_days AS DOUBLE) AS base_pay,
           CAST(s.monthly_commission AS DOUBLE) AS monthly_commission, CAST(s.salary AS DOUBLE) AS salary
    FROM salaries s""",
    "salaries",
)

STOCK_MONTHLY_TURNOVER_SQL = _query(
    f"""SELECT stock_id, {_month('date')} AS month, {_year('date')} AS year,
           count(*) FILTER (WHERE transactiontype = 1) AS n_purchases,
           count(*) FILTER (WHERE transactiontype = 2) AS n_sales,
           CAST(coalesce(sum(v) FILTER (WHERE transactiontype = 1), 0) AS DOUBLE) AS purchase_dollars,
           CAST(coalesce(sum(v) FILTER (WHERE transactiontype = 2), 0) AS DOUBLE) AS sale_dollars
    FROM cfi WHERE transactiontype IN (1, 2) GROUP BY ALL""",
    "cfi",
)

INVESTOR_MONTHLY_ACTIVITY_SQL = _query(
    f"""SELECT investor_id, {_month('date')} AS month, {_year('date')} AS year, count(*) AS n_calls,
           count(*) FILTER (WHERE transactiontype = 1) AS n_purchases,
           count(*) FILTER (WHERE transactiontype = 2) AS n_sales,
           CAST(coalesce(sum(v) FILTER (WHERE transactiontype = 1), 0) AS DOUBLE) AS purchase_dollars,
           CAST(coalesce(sum(v) FILTER (WHERE transactiontype = 2), 0) AS DOUBLE) AS sale_dollars,
           CAST(coalesce(sum(v) FILTER (WHERE transactiontype = 1), 0)
                - coalesce(sum(v) FILTER (WHERE transactiontype = 2), 0) AS DOUBLE) AS net_dollars
    FROM fact GROUP BY ALL""",
    "fact",
)

INVESTOR_COMMISSION_VALUE_SQL = _query(
    """SELECT investor_id, (SELECT ic.currency FROM investor_currency ic WHERE ic.investor_id = c.investor_id) AS currency,
           count(*) AS n_transactions, CAST(sum(commission) AS DOUBLE) AS total_commission
    FROM commission c GROUP BY investor_id""",
    "commission",
    "investor_currency",
)

CURRENCY_COMMISSION_BY_MONTH_SQL = _query(
    f"""SELECT currency, {_month('date')} AS month, {_year('date')} AS year, count(*) AS n_transactions,
           CAST(sum(commission) AS DOUBLE) AS commission
    FROM commission GROUP BY ALL""",
    "commission",
)

TRANSACTIONS_LOCAL_CURRENCY_SQL = _query(
    """SELECT source_file, line_no, currency, CAST(v AS DOUBLE) AS transaction_value_dollars, exchange_rate,
           CAST(v AS DOUBLE) / exchange_rate AS local_value
    FROM rated WHERE transactiontype IN (1, 2)""",
    "rated",
)

BROKER_SALARY_CHANGE_SQL = _query(
    """SELECT s.broker_id, s.month, s.year, CAST(s.salary AS DOUBLE) AS salary,
           CAST(p.salary AS DOUBLE) AS previous_salary, CAST(s.salary - p.salary AS DOUBLE) AS change
    FROM salaries s LEFT JOIN salaries p
      ON p.broker_id = s.broker_id
     AND p.year * 12 + p.month = s.year * 12 + s.month - 1""",
    "salaries",
)

DAILY_COMPANY_COMMISSION_SQL = _query(
    """SELECT date, CAST(day_commission AS DOUBLE) AS day_commission,
           CAST(sum(day_commission) OVER (PARTITION BY year(date), month(date) ORDER BY date) AS DOUBLE) AS month_to_date
    FROM daily_commission""",
    "daily_commission",
)

STREAMED_FACT_SQL = _query(
    """SELECT source_file, line_no, broker_id, investor_id, date, transactiontype, stock_id,
           CAST(v AS DOUBLE) AS transaction_value_dollars FROM fact""",
    "fact",
)

BROKER_DAILY_ACTIVITY_SQL = _query(
    """SELECT broker_id, date, count(*) AS n_calls, count(*) FILTER (WHERE transactiontype = 1) AS n_purchases,
           CAST(coalesce(sum(v) FILTER (WHERE transactiontype = 1), 0) AS DOUBLE) AS purchase_dollars
    FROM fact GROUP BY broker_id, date""",
    "fact",
)

DAILY_COMMISSION_SQL = _query(
    "SELECT date, CAST(day_commission AS DOUBLE) AS day_commission FROM daily_commission", "daily_commission"
)

BROKER_SESSIONS_SQL = _query(
    """SELECT broker_id, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS n_calls,
           count(*) FILTER (WHERE transactiontype = 1) AS n_purchases
    FROM (SELECT *, count(*) FILTER (WHERE pause > INTERVAL 60 MINUTES) OVER w AS session
          FROM (SELECT *, logged_at - lag(logged_at) OVER w AS pause
                FROM resolved WHERE broker_id IS NOT NULL
                WINDOW w AS (PARTITION BY broker_id ORDER BY logged_at, source_file, line_no))
          WINDOW w AS (PARTITION BY broker_id ORDER BY logged_at, source_file, line_no))
    GROUP BY broker_id, session""",
    "resolved",
)

APPENDED_STOCK_SPOTS_SQL = _query(
    f"""SELECT num AS stock_id, d AS date, max(value) AS value
    FROM (SELECT DISTINCT num, {_day('time')} AS d, value FROM price_updates) u
    WHERE d IS NOT NULL AND num IN (SELECT num FROM stocks)
      AND NOT EXISTS (SELECT 1 FROM spots s WHERE s.stock_id = u.num AND s.date = u.d)
    GROUP BY num, d HAVING count(*) = 1""",
    "spots",
)

# ------------------------------------------------------------------ loads and closings
AUDIT_CALL_LOAD_SQL = _query(
    """SELECT c.source_file, c.n_received, c.n_received - l.n AS n_copies,
           greatest(l.last - 1, 0) - l.numbered AS n_missing, l.n_bad_date, l.n_bad_value, l.n - l.n_bad_date - l.n_bad_value AS n_loaded,
           coalesce(f.n_no_broker, 0) AS n_no_broker, coalesce(f.n_no_stock, 0) AS n_no_stock, coalesce(f.n_no_value, 0) AS n_no_value
    FROM (SELECT source_file, count(*) AS n_received FROM call_log GROUP BY 1) c
    JOIN (SELECT source_file, count(*) AS n, max(line_no) AS last, count(*) FILTER (WHERE line_no >= 2) AS numbered,
                 count(*) FILTER (WHERE call_date IS NULL) AS n_bad_date,
                 count(*) FILTER (WHERE call_date IS NOT NULL AND NOT regexp_full_match(value, '-?[0-9]+([.][0-9]+)?[$]?')) AS n_bad_value
          FROM parsed GROUP BY 1) l USING (source_file)
    LEFT JOIN (SELECT source_file, count(*) FILTER (WHERE broker_id IS NULL) AS n_no_broker,
                      count(*) FILTER (WHERE transactiontype > 0 AND stock_id IS NULL) AS n_no_stock,
                      count(*) FILTER (WHERE transactiontype > 0 AND v IS NULL) AS n_no_value
               FROM fact GROUP BY 1) f USING (source_file)""",
    "parsed",
    "fact",
)

_cte(
    "worked_then",
    ("cfi", "parsed"),
    f"""SELECT broker_id, {_month('date')} AS month, {_year('date')} AS year, count(DISTINCT date) AS days,
           count(*) FILTER (WHERE transactiontype = 1) AS purchases,
           sum(v * CASE WHEN stock_type = 1 THEN 0.01 ELSE 0.5 END) FILTER (WHERE transactiontype = 1) AS commission
    FROM cfi JOIN (SELECT source_file, line_no, logged_at FROM parsed) USING (source_file, line_no)
    WHERE transactiontype IN (0, 1) AND logged_at < date_trunc('month', date) + INTERVAL 1 MONTH GROUP BY ALL""",
)
PAYROLL_BACK_PAY_SQL = _query(
    """SELECT s.broker_id, s.month, s.year, CAST(s.salary AS DOUBLE) AS salary,
           CAST(100 * t.days + t.commission AS DOUBLE) AS salary_at_close,
           CAST(s.salary - coalesce(100 * t.days + t.commission, 0) AS DOUBLE) AS back_pay
    FROM salaries s LEFT JOIN (SELECT * FROM worked_then WHERE purchases > 0) t
      ON t.broker_id = s.broker_id AND t.month = s.month AND t.year = s.year""",
    "salaries",
    "worked_then",
)

# ------------------------------------------------------------------ holdings
# Millionths of shares are whole numbers here: dollars by price, rounded half up.
_cte(
    "share_trades",
    ("fact", "spots"),
    """SELECT f.*, CASE WHEN p.value > 0 THEN
             (2 * CAST(CAST(f.v AS DECIMAL(24,6)) * 1000000 AS HUGEINT) * 1000000
              + CAST(CAST(p.value AS DECIMAL(18,6)) * 1000000 AS HUGEINT))
             // (2 * CAST(CAST(p.value AS DECIMAL(18,6)) * 1000000 AS HUGEINT)) END AS millionths
    FROM fact f LEFT JOIN spots p ON p.stock_id = f.stock_id AND p.date = f.date
    WHERE transactiontype IN (1, 2) AND investor_id IS NOT NULL AND f.stock_id IS NOT NULL""",
)
INVESTOR_HOLDINGS_SQL = _query(
    """SELECT investor_id, h.stock_id, bought / 1e6 AS shares_bought, sold / 1e6 AS shares_sold, (bought - sold) / 1e6 AS shares_held,
           n_unpriced, last_price, (bought - sold) / 1e6 * last_price AS market_value
    FROM (SELECT investor_id, stock_id, coalesce(sum(millionths) FILTER (WHERE transactiontype = 1), 0) AS bought,
                 coalesce(sum(millionths) FILTER (WHERE transactiontype = 2), 0) AS sold,
                 count(*) FILTER (WHERE millionths IS NULL) AS n_unpriced
          FROM share_trades GROUP BY ALL) h
    LEFT JOIN (SELECT stock_id, arg_max(value, date) AS last_price FROM spots WHERE value IS NOT NULL GROUP BY 1) p
      ON p.stock_id = h.stock_id""",
    "share_trades",
)

TRADES_AT_LAST_PRICE_SQL = _query(
    """SELECT source_file, line_no, stock_id, date, price_date,
           CASE WHEN value LIKE '%$' THEN CAST(amount AS DOUBLE)
                ELSE CAST(CAST(amount AS DECIMAL(20,8)) * (SELECT CAST(s.value AS DECIMAL(18,8)) FROM spots s
                     WHERE s.stock_id = t.stock_id AND s.date = t.price_date) AS DOUBLE) END AS value_dollars
    FROM (SELECT source_file, line_no, stock_id, call_date AS date, value, amount,
                 CASE WHEN value NOT LIKE '%$' THEN
                   (SELECT max(s.date) FROM spots s WHERE s.stock_id = r.stock_id AND s.value IS NOT NULL
                    AND s.date BETWEEN r.call_date - 7 AND r.call_date) END AS price_date
          FROM resolved r WHERE value IS NOT NULL) t""",
    "resolved",
    "spots",
)

# ------------------------------------------------------------------ the whole warehouse
_BUILT = {
    "stock_types": STOCK_TYPES_SQL,
    "dim_stock": DIM_STOCK_SQL,
    "dim_stock_spots": DIM_STOCK_SPOTS_SQL,
    "countries": COUNTRIES_SQL,
    "email_providers": EMAIL_PROVIDERS_SQL,
    "dim_investor": DIM_INVESTOR_SQL,
    "exchange_rates": EXCHANGE_RATES_SQL,
    "dim_manager": DIM_MANAGER_SQL,
    "dim_broker": DIM_BROKER_SQL,
    "fact_call": FACT_CALL_SQL,
    "mart_bookkeeping": MART_BOOKKEEPING_SQL,
    "mart_cfo": MART_CFO_SQL,
    "mart_manager": MART_MANAGER_SQL,
    "mart_ceo": MART_CEO_SQL,
}
WAREHOUSE_TABLES_SQL = "SELECT 'transaction_types' AS table_name, 3 AS n_rows" + "".join(
    f"\nUNION ALL SELECT '{name}', (SELECT count(*) FROM ({sql}))" for name, sql in _BUILT.items()
)

_EARLIER = "(SELECT * FROM call_log WHERE date_trunc('month', logged_at) < (SELECT date_trunc('month', max(logged_at)) FROM call_log))"
_INCOME = "SELECT month, year, CAST(company_net_income AS DOUBLE) AS income FROM net_income"
REFRESHED_REPORTS_SQL = _query(
    f"""SELECT c.month, c.year, CAST(c.company_commission AS DOUBLE) AS company_commission,
           CAST(e.company_expense AS DOUBLE) AS company_expense, CAST(n.company_net_income AS DOUBLE) AS company_net_income,
           p.income AS previous_net_income,
           EXISTS (SELECT 1 FROM valid v WHERE month(v.call_date) = c.month AND year(v.call_date) = c.year
                   AND date_trunc('month', v.logged_at) = (SELECT date_trunc('month', max(logged_at)) FROM call_log)) AS refreshed
    FROM company_commissions c
    LEFT JOIN company_expense e ON e.month = c.month AND e.year = c.year
    LEFT JOIN net_income n ON n.month = c.month AND n.year = c.year
    LEFT JOIN ({_query(_INCOME, "net_income").replace("FROM call_log)", f"FROM {_EARLIER})")}) p ON p.month = c.month AND p.year = c.year""",
    "company_commissions",
    "net_income",
    "valid",
)

_SAME_PHONE = "contains(a.phone, '-') AND substring(a.phone, instr(a.phone, '-') + 1) <> '' AND contains(b.phone, '-') AND substring(a.phone, instr(a.phone, '-') + 1) = substring(b.phone, instr(b.phone, '-') + 1)"
DUPLICATE_INVESTORS_SQL = f"""WITH RECURSIVE inv AS MATERIALIZED ({DIM_INVESTOR_SQL}),
links AS MATERIALIZED (
    SELECT a.investor_id AS a, b.investor_id AS b FROM inv a JOIN inv b
      ON a.investor_id <> b.investor_id
     AND ((trim(a.email) <> '' AND lower(trim(a.email)) = lower(trim(b.email))) OR ({_SAME_PHONE}))
     AND levenshtein(lower(trim(a.name)), lower(trim(b.name))) <= 2),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT investor_id, least(investor_id, (SELECT min(b) FROM reached r WHERE r.a = investor_id)) AS group_id, name
FROM inv WHERE investor_id IN (SELECT a FROM links)"""
