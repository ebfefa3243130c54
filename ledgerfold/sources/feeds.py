"""The firm's raw feeds.

The loading jobs receive eight feeds: the monthly call logs, the broker and
stock lists, daily stock prices, daily exchange rates, late price updates and
two investor lists. ``Feeds`` holds them as lazy DataFrames, read either from
a folder of Parquet tables or from CSV exports with an explicit schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_NAMES = (
    "call_log",
    "brokers",
    "stocks",
    "stock_prices",
    "fx_rates",
    "price_updates",
    "past_investors",
    "new_investors",
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t(), True) for n, t in fields])


# Feed schemas as the loading jobs receive them; dates inside text are day-first.
FEED_SCHEMAS: dict[str, StructType] = {
    "call_log": _schema(
        ("broker", StringType),
        ("call_date", StringType),
        ("stock", StringType),
        ("value", StringType),
        ("iid", LongType),
        ("month", IntegerType),
        ("source_file", StringType),
        ("line_no", LongType),
        ("logged_at", TimestampType),
    ),
    "brokers": _schema(("num", LongType), ("name", StringType), ("managerid", LongType), ("bdate", StringType)),
    "stocks": _schema(("num", LongType), ("name", StringType), ("type", StringType)),
    "stock_prices": _schema(("num", LongType), ("time", StringType), ("value", DoubleType)),
    "fx_rates": _schema(("date", StringType), ("s_to_d", DoubleType), ("e_to_d", DoubleType)),
    "price_updates": _schema(
        ("num", LongType), ("time", StringType), ("value", DoubleType), ("submitted_at", TimestampType)
    ),
    "past_investors": _schema(
        ("num", LongType),
        ("name", StringType),
        ("email", StringType),
        ("state", StringType),
        ("cur", StringType),
        ("phone", StringType),
        ("annual_salary", DoubleType),
    ),
    "new_investors": _schema(
        ("investor_name", StringType),
        ("email", StringType),
        ("state", StringType),
        ("income", DoubleType),
        ("phone", StringType),
    ),
}


def read_parquet_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed from ``<folder>/<name>.parquet``, projected to its declared columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = FEED_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


# Column headers in the CSV files that differ from the declared names.
CSV_HEADERS = {"s_to_d": "s to d", "e_to_d": "e to d"}
# An empty field, quoted or not, is NULL; a quote inside a quoted field is doubled.
CSV_OPTIONS = {"mode": "FAILFAST", "escape": '"', "nullValue": "", "emptyValue": ""}


# Text of numbers and timestamps. Without this check NaN, Infinity and 1.5d would count as numbers.
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_FIELD_TEXT = {
    IntegerType(): r"^[+-]?[0-9]+\z",
    LongType(): r"^[+-]?[0-9]+\z",
    DoubleType(): _NUMBER,
    TimestampType(): r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z\z",
}


def _as_text(schema: StructType, names: list[str]) -> StructType:
    return StructType([StructField(name, StringType(), True) for name, _ in zip(names, schema.fields, strict=True)])


def _typed(field: StructField, text: Column) -> Column:
    """``text`` under the field's declared type; other text than the type's raises an error."""
    pattern = _FIELD_TEXT.get(field.dataType)
    if pattern is None:
        return text.alias(field.name)
    wrong = F.raise_error(F.concat(F.lit(f"Not a value of {field.name}: "), text)).cast(field.dataType)
    return F.when(text.isNull() | text.rlike(pattern), text.cast(field.dataType)).otherwise(wrong).alias(field.name)


def csv_header(name: str) -> list[str]:
    return [CSV_HEADERS.get(c, c) for c in FEED_SCHEMAS[name].names]


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One feed from CSV files with a header line, under its declared columns.

    A wrong header or a malformed line fails the read rather than being silently dropped.
    """
    schema = FEED_SCHEMAS[name]
    reader = spark.read.schema(_as_text(schema, csv_header(name))).options(header=True, enforceSchema=False, **CSV_OPTIONS)
    rows = reader.csv(path).toDF(*schema.names)
    return rows.select(*[_typed(f, F.col(f.name)) for f in schema.fields])


def files_without_header(lines: DataFrame) -> DataFrame:
    """(feed, file) of the files whose first line is missing."""
    return lines.groupBy("feed", "file").agg(F.min("line_no").alias("first")).where("first <> 1").drop("first")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """The data lines of CSV files of several feeds: feed, and one column per feed with the line's fields.

    ``lines`` holds feed, line_no (1 is the header) and line. Every line is parsed where it is, so a
    file of any size is read by many tasks. A wrong header, an unknown feed or a malformed line
    raises an error.
    """
    feed, line = F.col("feed"), F.col("line")
    headers = F.create_map(*[F.lit(x) for n in FEED_NAMES for x in (n, ",".join(csv_header(n)))])
    is_header = F.col("line_no") == 1
    wrong = feed.isNull() | ~F.coalesce(feed.isin(*FEED_NAMES), F.lit(False)) | (
        is_header & ~F.replace(line, F.lit('"'), F.lit("")).eqNullSafe(F.try_element_at(headers, feed))
    )
    is_data = F.when(wrong, F.raise_error(F.concat(F.lit("Unexpected feed or header: "), line))).otherwise(~is_header)
    texts = [
        F.when(feed == n, F.from_csv(line, _as_text(FEED_SCHEMAS[n], FEED_SCHEMAS[n].names).toDDL(), CSV_OPTIONS)).alias(n)
        for n in FEED_NAMES
    ]
    parsed = [
        F.when(feed == n, F.struct(*[_typed(f, F.col(f"{n}.{f.name}")) for f in FEED_SCHEMAS[n].fields])).alias(n)
        for n in FEED_NAMES
    ]
    return lines.where(is_data.cast("boolean")).select("feed", *texts).select("feed", *parsed)


@dataclass
class Feeds:
    """The eight raw feeds as DataFrames."""

    call_log: DataFrame
    brokers: DataFrame
    stocks: DataFrame
    stock_prices: DataFrame
    fx_rates: DataFrame
    price_updates: DataFrame
    past_investors: DataFrame
    new_investors: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Feeds:
        return cls(**{n: read_parquet_feed(spark, folder, n) for n in FEED_NAMES})

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> Feeds:
        return cls(**{n: read_csv_feed(spark, f"{folder.rstrip('/')}/{n}.csv", n) for n in FEED_NAMES})
