"""What several corpus operators share: stored intermediate tables and text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerfold.sources.storage import checkpoint_dir, fresh_folder

RESULTS_AT_ONCE = 1_000

#: Rows of a few numbers that are broadcast, at most; more are joined by shuffling.
BROADCAST_ROWS = 1_000_000

#: Bytes of the words used for matching phrases: ASCII letters (lower-cased), digits and
#: every byte of a non-ASCII character. All other bytes separate words.
MATCH_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def match_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters."""
    return text.translate(MATCH_BYTES).split() if text else []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared checkpoint folder and read it back.

    This cuts the lineage, so that a lost executor costs a reread and not a recomputation.
    """
    spark = df.sparkSession
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
    path = fresh_folder(f"{shared.rstrip('/')}/llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows of a few numbers."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_function(
    make: Callable[[], Callable[..., tuple]], returns: str
) -> Callable[..., Column]:
    """A column function over texts (and further columns) that returns a struct.

    ``make`` runs once in each task and returns the function of one row's values. Only the
    columns named go to Python, in Arrow batches. The function counts as non-deterministic
    so that a filter on its result does not make Spark run it a second time.
    """
    schema = StructType.fromDDL(returns)
    names = schema.fieldNames()

    @F.pandas_udf(schema)
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        one = make()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            # Results leave in smaller pieces than texts arrive in, to bound the memory they take.
            for at in range(0, max(1, len(columns[0])), RESULTS_AT_ONCE):
                rows = zip(*[column.iloc[at : at + RESULTS_AT_ONCE] for column in columns], strict=True)
                yield pd.DataFrame([one(*row) for row in rows], columns=names)

    return run.asNondeterministic()
