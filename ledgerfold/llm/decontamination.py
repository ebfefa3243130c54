"""Finding benchmark questions and answers in documents.

A document word is hit when it stands inside a passage of ``window`` consecutive words
that a benchmark item also has. All passages are searched at once by an Aho-Corasick
automaton whose letters are whole words, so each document is scanned once.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.common import MATCH_BYTES, match_words, stored, text_function

#: Bytes of benchmark text in one automaton, which takes about 100 times as much memory in
#: each Python worker. A larger benchmark is searched in several scans.
AUTOMATON_TEXT_BYTES = 1_000_000

FINDINGS = (
    "n_words long, n_hit long, items array<string>, "
    "word_ranges array<long>, spans array<struct<start: long, end: long>>"
)


class PassageScanner:
    """Finds the windows of ``items`` (id, text) in the words of a text."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self.codes: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in match_words(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                ids = owners.setdefault(tuple(words[at : at + window]), set())
                if item is not None:
                    ids.add(item)
        for key, ids in owners.items():
            self.automaton.add_word(key, (len(key), ids))
        if owners:
            self.automaton.make_automaton()

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, (first, last + 1) word of each occurrence, and ids of the items found."""
        words = match_words(text)
        found: list[tuple[int, int]] = []
        items: set[str] = set()
        if words and self.codes:
            code = self.codes.get
            for last, (length, ids) in self.automaton.iter(tuple([code(w, 0) for w in words])):
                found.append((last - length + 1, last + 1))
                items |= ids
        return len(words), found, items


def covered(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjacent word ranges merged into disjoint ones, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def character_spans(text: bytes, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character offsets in the original text of ranges of its words."""
    inside = np.frombuffer(text.translate(MATCH_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    characters = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [
        {"start": int(characters[starts[first]]), "end": int(characters[ends[last - 1]])}
        for first, last in ranges
    ]


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    into: str = "contamination",
) -> DataFrame:
    """``documents`` with a struct column ``into`` that tells what they share with ``benchmark``.

    Its fields: ``n_words``; ``n_hit``, the words inside shared passages; ``items``, the sorted
    ids of the items found; ``word_ranges``, first and last + 1 word of each hit stretch, in
    one list; ``spans``, the same stretches as character offsets of the text.

    An item of fewer than ``window`` words is one passage; one without words is none. NULL
    and empty texts have no words and no hits. An item without an id makes hits but is not
    listed. Repeated items count once. A column already named ``into`` is replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text")
    ).where("octet_length(text) > 0")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-size // AUTOMATON_TEXT_BYTES) or 1
    out = documents
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        # About AUTOMATON_TEXT_BYTES at most, by the choice of the number of parts.
        passages = spark.sparkContext.broadcast([(r.id, bytes(r.text)) for r in mine.collect()])

        def make(passages=passages):
            scanner = PassageScanner(passages.value, window)

            def one(value: bytes | None, known_ranges, known_items):
                n_words, found, ids = scanner.scan(value)
                ranges = covered([*found, *zip(known_ranges[::2], known_ranges[1::2], strict=True)])
                return (
                    n_words,
                    sum(end - start for start, end in ranges),
                    sorted(ids.union(known_items)),
                    [edge for stretch in ranges for edge in stretch],
                    character_spans(value, ranges) if ranges else [],
                )

            return one

        known = (
            [F.col(into).word_ranges, F.col(into)["items"]]
            if part
            else [F.array().cast("array<long>"), F.array().cast("array<string>")]
        )
        scan = text_function(make, FINDINGS)(F.col(text).cast("binary"), *known)
        out = out.withColumn(into, scan)
        if parts > 1:
            out = stored(out, "passages")  # so that one automaton at a time is in memory
    return out


def is_contaminated(findings: Column) -> Column:
    """True when passages of the benchmark make up at least a twentieth of the words."""
    return (findings.n_hit > 0) & (20 * findings.n_hit >= findings.n_words)
