"""Finding passages that repeat themselves: a word, a line or a page said over and over.

A run is a stretch of words in which every word equals the one a period later. A window's least
hash (its minimizer) depends only on the words in the window, so inside a run minimizers stand a
period apart. Every scale looks for periods from w + 1 to 2w: it hashes all stretches of 2w words
and keeps the minimizers of w neighbouring ones. Two equal minimizers at such a distance seed a
run, which is then extended word by word. A run of four periods is long enough for two such
windows, so none is missed: window, stretch and period together are at most 4 periods long.
Periods too short for windows are found by comparing all words with those a few places later.

The texts of a batch are laid end to end, with a mark of its own after each, and searched
together. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.coded_words import WordCodes, mixed, texts_function

#: A run has this many periods at least, and this many words. Fewer periods than 4 would be missed.
MIN_PERIODS = 4
MIN_WORDS = 6
#: Periods up to this are found by comparing words directly. A power of two.
DIRECT = 4


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches where ``same`` holds."""
    edges = np.flatnonzero(np.diff(same.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _of_windows(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest value of all windows of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(stretches: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of minimizers that return after ``width`` + 1 to 2 ``width`` words, and the distances."""
    least = _of_windows(np.minimum, stretches, width)
    chosen = _of_windows(np.maximum, np.pad(least, width - 1), width) == stretches
    places = np.flatnonzero(chosen)
    places = places[np.argsort(stretches[places], kind="stable")]
    apart = np.diff(places)
    equal = stretches[places[1:]] == stretches[places[:-1]]
    seeds = np.flatnonzero(equal & (apart > width) & (apart <= 2 * width))
    return places[seeds], apart[seeds]


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many items at the start of two sequences are the same."""
    begin, step, size = 0, 64, min(len(left), len(right))
    while begin < size:
        end = min(size, begin + step)
        differ = left[begin:end] != right[begin:end]
        if differ.any():
            return begin + int(differ.argmax())
        begin, step = end, step * 2
    return size


def find_runs(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in ``codes``, by start and end.

    ``ends`` holds the place after the last word of every text, where ``codes`` has a value that
    is found nowhere else.
    """
    found = []

    def keep(start, end, period) -> None:
        long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack(np.broadcast_arrays(start, end, period), 1)[long])

    for period in range(1, DIRECT + 1):
        begin, end = _stretches(codes[period:] == codes[:-period])
        keep(begin, end + period, np.int64(period))
    lengths = np.diff(ends, prepend=-1)
    width, stretches, original, place = DIRECT, codes, codes, np.arange(len(codes))
    size = 1
    while True:
        # Texts too short for four periods of this scale take no further part.
        enough = lengths > MIN_PERIODS * (width + 1)
        if not enough.any():
            break
        if not enough.all():
            stay = np.repeat(enough, lengths)
            codes, place, lengths = codes[stay], place[stay], lengths[enough]
            stretches = stretches[stay[: len(stretches)]]
        while size < 2 * width:
            stretches = mixed(stretches[:-size] + np.uint64(3) * mixed(stretches[size:]))
            size *= 2
        at, periods = _seeds(stretches, width)
        order = np.lexsort((at, periods))
        last, until = 0, -1
        for seed, period in zip(at[order].tolist(), periods[order].tolist(), strict=True):
            if period == last and seed < until:
                continue
            end = seed + _equal_ahead(codes[seed:], codes[seed + period :])
            start = seed - _equal_ahead(codes[:seed][::-1], codes[period : seed + period][::-1])
            last, until = period, end
            if end > start:
                keep(place[start : start + 1], place[start : start + 1] + end - start + period, np.int64(period))
        width *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run also has every multiple of its period; the least one names it.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[first]


def _searcher() -> Callable[[list], dict]:
    known = WordCodes()

    def search(texts: list[bytes | None]) -> dict:
        words = [text.split() if text else [] for text in texts]
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        flat = [word for one in words for word in (*one, b"")]
        codes = known.of(flat)
        codes[ends] = np.arange(len(texts), dtype=np.uint64)
        runs = find_runs(codes, ends)
        begins = np.concatenate(([0], ends[:-1] + 1))
        owner = np.searchsorted(ends, runs[:, 0])
        depth = np.zeros(len(codes) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 1], -1)
        repeated = np.cumsum(depth) > 0
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        columns = {"starts": [], "lengths": [], "periods": [], "collapsed": []}
        for at, one in enumerate(words):
            own = runs[bounds[at] : bounds[at + 1]]
            own = own[np.lexsort((own[:, 2], own[:, 0]))]
            columns["starts"].append(own[:, 0] - begins[at])
            columns["lengths"].append(own[:, 1] - own[:, 0])
            columns["periods"].append(own[:, 2])
            if len(own):
                one = [word for word, drop in zip(one, repeated[begins[at] : ends[at]], strict=True) if not drop]
            columns["collapsed"].append(b" ".join(one))
        return columns

    return search


def with_periodic_runs(documents: DataFrame, *, text: str = "text", into: str = "repetition") -> DataFrame:
    """Adds ``into``: the runs of every text (start, length, period), and the text without repetitions.

    Starts count words from 0; runs are ordered by start and period. ``collapsed`` keeps each
    run's first period, its words joined by single spaces. NULL and empty texts, and those of
    white space only, have no runs and an empty ``collapsed``. A column that is already called
    ``into`` is replaced; all others stay, and so does every row.
    """
    fields = "starts array<long>, lengths array<long>, periods array<long>, collapsed binary"
    searched = documents.withColumn(into, texts_function(_searcher, fields)(F.col(text).cast("binary")))
    runs = F.arrays_zip(
        F.col(f"{into}.starts").alias("start"), F.col(f"{into}.lengths").alias("length"), F.col(f"{into}.periods").alias("period")
    ).cast("array<struct<start:long,length:long,period:long>>")
    collapsed = F.col(f"{into}.collapsed").cast("string")
    return searched.withColumn(into, F.struct(runs.alias("runs"), collapsed.alias("collapsed")))


def most_repeated(runs: Column) -> Column:
    """The run with most repetitions of its period, the first one of equals; NULL if there is none."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)
