"""Words as 64-bit hashes, for operators that compare sequences of words with numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Words whose hashes a Python worker remembers.
REMEMBERED = 200_000
#: Bytes of text that a task works on at once; a longer text is taken alone.
BYTES_AT_ONCE = 2_000_000


class WordCodes(dict):
    """The hash of every word asked for. Words are what white space (ASCII) separates."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, so that sums and differences of the results collide no more than chance."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(29))


def in_pieces(texts: pd.Series, most: int | None = None) -> Iterator[slice]:
    """Slices of ``texts`` of ``most`` bytes (``BYTES_AT_ONCE`` if not told), or of one longer text."""
    most = most or BYTES_AT_ONCE
    begin = size = 0
    for at, text in enumerate(texts):
        length = len(text) if text else 0
        if at > begin and size + length > most:
            yield slice(begin, at)
            begin, size = at, 0
        size += length
    yield slice(begin, len(texts))


def texts_function(make: Callable[[], Callable[[list], dict]], returns: str) -> Callable[[Column], Column]:
    """A column function over binary texts that returns a struct.

    ``make`` runs once in each task. Its result gets many texts at once and returns a list of
    values for each field.
    """
    schema = StructType.fromDDL(returns)

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        many = make()
        for batch in batches:
            for piece in in_pieces(batch):
                yield pd.DataFrame(many(batch.iloc[piece].to_list()), columns=schema.fieldNames())

    return run.asNondeterministic()
