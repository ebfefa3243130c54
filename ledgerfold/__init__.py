"""ledgerfold: a brokerage data warehouse on Spark.

Turns a brokerage firm's raw feeds (monthly call logs, broker and stock
lists, daily prices and exchange rates, investor lists) into a checked
dimensional model, then computes broker pay, company commission and net
income, and team performance, and publishes them as report tables.

Packages:
  functions   column expressions for the firm's text, money and report rules
  sources     feed readers and Parquet warehouse storage
  operators   DataFrame-in, DataFrame-out building blocks
  plans       the warehouse wiring and one job per table or report
  streaming   continuous and incremental loading of the call log
"""

__version__ = "0.1.0"
