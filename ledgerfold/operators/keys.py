"""Consecutive surrogate keys.

Warehouse tables number their rows 1, 2, 3, ... (or from a seed) in a given
order. A global ``row_number()`` window pulls every row into one task, so
tables that grow with the data are numbered in distributed steps instead:
rows are cut into bounded buckets, the small table of bucket sizes is turned
into running offsets, and each row adds its position inside its bucket.
Every step is deterministic, so a recomputed task (say, after a lost
executor) gives every row the same key again.

* ``with_line_ids`` numbers lines of files, in (file, line number) order; a
  bucket is a run of 65,536 line numbers of one file, so even a file holding
  a third of all lines is spread over many tasks.
* ``with_consecutive_ids`` numbers rows in any order: it range-partitions and
  sorts them, materializes that layout with ``checkpoint()`` in the shared
  checkpoint folder (range bounds come from sampling, so the layout is fixed
  once and read back), then numbers each partition from its offset.
* ``with_lookup_ids`` numbers the rows of small lookup tables (distinct stock
  types, countries, e-mail providers), whose size is bounded by their domain
  and not by the data volume, with one plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_ledgerfold_pid"
_POS = "_ledgerfold_pos"
_OFF = "_ledgerfold_off"
_BUCKET = "_ledgerfold_bucket"

LINES_PER_BUCKET = 1 << 16
#: Places in one of Spark's bitmaps.
BITMAP_BITS = 1 << 15


def _start(first: int | Column) -> Column:
    return first if isinstance(first, Column) else F.lit(first)


def _columns(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _lines_per_bucket(keyed: DataFrame, file_col: str, line_col: str, lines_per_bucket: int) -> DataFrame:
    """Number of different lines in each bucket, as ``_n``.

    Lines are marked in bitmaps, so that tasks send a few kilobytes for each bucket and not its lines.
    """
    place = F.pmod(F.col(line_col), F.lit(lines_per_bucket))
    marked = keyed.groupBy(file_col, _BUCKET, F.floor(place / F.lit(BITMAP_BITS)).alias("_part")).agg(
        F.bitmap_count(F.bitmap_construct_agg(place % F.lit(BITMAP_BITS))).alias("_marked")
    )
    return marked.groupBy(file_col, _BUCKET).agg(F.sum("_marked").alias("_n"))


def with_line_ids(
    df: DataFrame,
    file_col: str,
    line_col: str,
    id_col: str,
    *,
    first: int | Column = 1,
    lines_per_bucket: int = LINES_PER_BUCKET,
    repeated: bool = False,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``first, first+1, ...`` in (file, line) order.

    (file, line) must be unique; of ``repeated`` lines, one each is kept. The offsets table has one row per bucket,
    i.e. about rows / ``lines_per_bucket`` rows, and is joined back (Spark
    broadcasts it when its measured size allows).
    """
    bucket = F.floor(F.col(line_col) / F.lit(lines_per_bucket))
    keyed = df.withColumn(_BUCKET, bucket)
    if repeated:
        # Copies meet in their bucket, so that one shuffle of the rows serves to drop them and to number the rest.
        keyed = keyed.repartition(file_col, _BUCKET).dropDuplicates([file_col, _BUCKET, line_col])
    sizes = _lines_per_bucket(df.withColumn(_BUCKET, bucket), file_col, line_col, lines_per_bucket)
    before = Window.orderBy(file_col, _BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(file_col, _BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFF))
    position = F.row_number().over(Window.partitionBy(file_col, _BUCKET).orderBy(line_col))
    return (
        keyed.withColumn(_POS, position)
        .join(offsets, [file_col, _BUCKET])
        .withColumn(id_col, (_start(first) + F.col(_OFF) + F.col(_POS) - F.lit(1)).cast("long"))
        .drop(_BUCKET, _POS, _OFF)
    )


def with_consecutive_ids(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str,
    *,
    first: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``first, first+1, ...`` in ``order_by`` order.

    Rows equal in every order column may take their keys in either order.
    ``first`` may be a column of a one-row frame joined in beforehand.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _columns(order_by)
    laid_out = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = laid_out.withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFF))
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(id_col, (_start(first) + F.col(_OFF) + F.col(_POS)).cast("long"))
        .drop(_PID, _POS, _OFF)
    )


def with_lookup_ids(df: DataFrame, order_by: list[str | Column], id_col: str, *, first: int = 1) -> DataFrame:
    """Add ``id_col`` numbering a small lookup table in ``order_by`` order (one window task)."""
    position = F.row_number().over(Window.orderBy(*_columns(order_by)))
    return df.withColumn(id_col, (position + F.lit(first - 1)).cast("int"))
