"""Exactly-once appends of call-log lines to a stored fact table.

Call-log files arrive over time, and a file or some of its lines may arrive
again. Each load run writes the fact rows of lines not stored yet into its
own folder ``run=<n>`` of the fact table; a run that stops before its write
commits leaves nothing visible, so the next run simply loads those lines
again. Quarantined lines go to ``quarantine/run=<n>`` the same way.

The stored table is its own record of loaded lines: (source_file, line_no)
of every committed row. A run reads only those two columns, and only in the
months of the calls that are arriving: a copy of a line has the same call date,
so it was stored under the same month. Quarantined lines are few and read whole.
Stored rows are never rewritten, so their call_id never changes; new ids
continue after the largest stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import calls
from ledgerfold.sources.storage import table_exists, table_path

RUN = "run"

# The columns of stored lines that later runs look at.
BOOKKEEPING = f"source_file string, line_no long, call_id long, {RUN} int"
MONTH = "call_month"


def fact_path(store: str) -> str:
    return table_path(store, "fact_call")


def quarantine_path(store: str) -> str:
    return table_path(store, "quarantine")


def stored(spark: SparkSession, path: str, *, by_month: bool = False) -> DataFrame | None:
    """What a stored table tells of earlier runs; also of runs that left no rows."""
    columns = f"{BOOKKEEPING}, {MONTH} date" if by_month else BOOKKEEPING
    return spark.read.schema(columns).parquet(path) if table_exists(spark, path) else None


def next_run(spark: SparkSession, store: str) -> int:
    """One more than the largest committed run number (0 for an empty store)."""
    last = -1
    # A run with only bad lines leaves rows in the quarantine alone.
    for path in (fact_path(store), quarantine_path(store)):
        table = stored(spark, path)
        found = table.agg(F.max(RUN)).first()[0] if table is not None else None
        last = max(last, -1 if found is None else int(found))
    return last + 1


def _keys_already_stored(spark: SparkSession, store: str, dated: DataFrame, before_run: int) -> list[DataFrame]:
    """Keys of stored and of quarantined lines that may be among the ``dated`` ones."""
    files = dated.select("source_file").distinct()
    found = []
    if (facts := stored(spark, fact_path(store), by_month=True)) is not None:
        # Calendar months are few. As values, they let Spark skip the other months' folders.
        months = dated.select(F.trunc("call_date", "month")).distinct().collect()
        found.append(facts.where(F.col(MONTH).isin([month for (month,) in months if month])))
    if (quarantined := stored(spark, quarantine_path(store))) is not None:
        found.append(quarantined)
    return [t.where(F.col(RUN) < before_run).select(*calls.LINE_KEY).join(files, "source_file", "left_semi") for t in found]


def new_lines(spark: SparkSession, arrived: DataFrame, store: str, run: int) -> tuple[DataFrame, DataFrame]:
    """Valid lines and failures among ``arrived`` that no earlier run has stored, copies included.

    Copies of a line are alike, so the few failures are picked before anything is shuffled.
    """
    dated = calls.dated_lines(arrived)
    valid, failures = calls.valid_lines(dated), calls.validate_call_log(dated)
    for done in _keys_already_stored(spark, store, dated, run):
        valid, failures = (lines.join(done, calls.LINE_KEY, "left_anti") for lines in (valid, failures))
    return valid, failures


def append_call_lines(
    spark: SparkSession,
    arrived: DataFrame,
    brokers: DataFrame,
    stocks: DataFrame,
    spots: DataFrame,
    store: str,
    run: int | None = None,
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Load the not-yet-stored lines of ``arrived`` as run ``run``; returns that run's fact rows.

    Re-running the same run number rewrites only that run's folders, which is
    how a restarted micro-batch stays exactly-once.
    """
    run = next_run(spark, store) if run is None else run
    valid, failures = new_lines(spark, arrived, store, run)
    if with_ids:
        previous = stored(spark, fact_path(store))
        top = 0
        if previous is not None:
            found = previous.where(F.col(RUN) < run).agg(F.max("call_id")).first()[0]
            top = int(found) if found is not None else 0
        valid = calls.with_call_ids(valid, first=top + 1, repeated=True)
        columns = ["call_id", *calls.FACT_COLUMNS]
    else:
        valid = calls.distinct_lines(valid)
        columns = list(calls.FACT_COLUMNS)
    facts = calls.fact_rows(valid, brokers, stocks, spots)
    out = facts.select(*columns, F.trunc("date", "month").alias("call_month"))
    _write_run(out, fact_path(store), run, ["call_month"], calls.LINE_KEY)
    _write_run(calls.distinct_lines(failures), quarantine_path(store), run, [], calls.LINE_KEY)
    return spark.read.schema(out.schema).parquet(table_path(fact_path(store), f"{RUN}={run}")).select(*columns)


def _write_run(df: DataFrame, path: str, run: int, partition_by: list[str], sort_by: list[str]) -> None:
    folder = table_path(path, f"{RUN}={run}")
    out = df.sortWithinPartitions(*partition_by, *sort_by).write.mode("overwrite")
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(folder)


def stored_facts(spark: SparkSession, store: str) -> DataFrame:
    """The whole stored fact table, without the bookkeeping columns."""
    facts = spark.read.parquet(fact_path(store))
    return facts.drop(RUN, "call_month")
