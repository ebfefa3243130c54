"""Removing passages that an earlier document has already: repeats of 13 or more words.

A suffix tree of all texts shows every repeat: suffixes that share their first words share a
node, as deep as the words they share. Trees are built for groups of suffixes with a common
prefix, each small enough for a task's memory:

1. Of the 3-grams in a window of 13 words, the one with the least hash is its anchor. Equal windows
   have equal anchors, so only suffixes that begin at anchors enter a tree, a sixth of all. They
   bring along the words that their windows have before the anchor.
2. The prefix that decides a suffix's group is the anchor's 3 words. Where these are frequent
   everywhere (a common line, the same word over and over), other anchors are preferred. If a window has
   no other, its prefix is longer: all 13 words. Of equal ones among them a task sends only
   its first document's.
3. In each group the suffixes are sorted, and the words that neighbours share give the tree's
   nodes. A window with b words before its anchor is repeated where suffixes meet in a node that is
   at least 13 - b words deep and have the same b words in front.
4. Windows that the smallest document of their node does not hold itself are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.coded_words import WordCodes, in_pieces, mixed
from ledgerfold.llm.common import stored, text_function

#: Words of the shortest repeat, and of an anchor.
WINDOW = 13
ANCHOR = 3
#: Bytes of text whose suffixes make up a group, about.
GROUP_BYTES = 8_000_000
#: Bytes of text that are cut to suffixes together.
CUT_BYTES = 4_000_000
#: Words that have short codes, and frequent anchors, at most. Which ones they are affects speed only.
SHORT_CODES = 65_535
FREQUENT_ANCHORS = 65_535
#: An anchor is frequent if it is more than one in so many, and occurs more often than this.
FREQUENT_SHARE = 50_000
FREQUENT_TIMES = 50_000
#: Removed passages that are sent to all tasks, at most; more are joined by shuffling.
BROADCAST_PASSAGES = 2_000_000

NO_KEY = 2**63 - 1


def _coded(texts: list[bytes | None], known: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, with a place after each text that no window may cover; and these places."""
    words = [text.split() if text else [] for text in texts]
    ends = np.cumsum([len(one) + 1 for one in words]) - 1
    return known.of([word for one in words for word in (*one, b"")]), ends


def _named(codes: np.ndarray, starts: np.ndarray | slice, n: int) -> np.ndarray:
    """A 64-bit name for the ``n`` words from each of ``starts`` on."""
    if isinstance(starts, slice):
        starts = np.arange(max(0, len(codes) - n + 1))
    names = np.full(len(starts), n, np.uint64)
    for k in range(n):
        names = mixed(names + codes[starts + k])
    return names


def _counter() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts of a task's most frequent words and anchors."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordCodes()
        for batch in batches:
            for piece in in_pieces(batch["text"]):
                codes, _ = _coded(batch["text"].iloc[piece].to_list(), known)
                for kind, ids, most in ((0, codes, SHORT_CODES), (1, _named(codes, slice(None), ANCHOR), FREQUENT_ANCHORS)):
                    ids, times = np.unique(ids, return_counts=True)
                    often = np.flatnonzero(times > 2)
                    often = often[np.argsort(-times[often])[:most]]
                    yield pd.DataFrame({"kind": kind, "id": ids[often].view(np.int64), "times": times[often]})

    return count


def _frequent(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words and anchors of all texts, as sorted codes."""
    counted = texts.select("text").mapInPandas(_counter(), "kind int, id long, times long")
    total = stored(counted.groupBy("kind", "id").agg(F.sum("times").alias("times")), "frequent")
    words = total.where("kind = 0").orderBy(F.desc("times"), "id").limit(SHORT_CODES)
    anchors = total.where("kind = 1")
    least = max(FREQUENT_TIMES, (anchors.agg(F.sum("times")).first()[0] or 0) // FREQUENT_SHARE)
    anchors = anchors.where(F.col("times") > least).orderBy(F.desc("times"), "id").limit(FREQUENT_ANCHORS)
    return tuple(np.sort(found.select("id").toPandas()["id"].to_numpy(np.int64).view(np.uint64)) for found in (words, anchors))


def _among(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in ``ordered``, and which of them it holds."""
    if not len(ordered):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values).clip(max=len(ordered) - 1)
    return at, ordered[at] == values


def _least_of_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first least value in every window of ``width`` values."""
    best, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        here, there = best[:-step], best[step:]
        best = np.where(values[there] < values[here], there, here)
        covered += step
    return best


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _suffixes(groups: int, common, frequent) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cuts texts to suffixes and packs those of each group.

    A suffix has ``windows`` windows, whose first begins at ``start``, ``before`` words ahead of the
    anchor. One without windows stands for a place where a repeat is already known to begin.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordCodes()
        for batch in batches:
            for piece in in_pieces(batch["text"], CUT_BYTES):
                yield pack(batch.iloc[piece], known)

    def pack(rows: pd.DataFrame, known: WordCodes) -> pd.DataFrame:
        order, text_id = rows["order"].to_numpy(np.int64), rows["text_id"].to_numpy(np.int64)
        codes, ends = _coded(rows["text"].to_list(), known)
        owner = np.repeat(np.arange(len(rows)), np.diff(ends, prepend=-1))
        first = np.flatnonzero(ends[owner] - np.arange(len(codes)) >= WINDOW)
        names = _named(codes, slice(None), ANCHOR)
        _, crowded = _among(names, frequent.value)
        anchor = _least_of_windows((names >> np.uint64(1)) | (crowded.astype(np.uint64) << np.uint64(63)), WINDOW - ANCHOR + 1)
        anchor = anchor[first] if len(first) else first
        alone = crowded[anchor]
        # Neighbouring windows with the same anchor make one suffix.
        starts, anchors = first[~alone], anchor[~alone]
        new = np.flatnonzero(np.diff(anchors, prepend=-1))
        windows = np.diff(new, append=len(anchors))
        starts, anchors = starts[new], anchors[new]
        # Windows that have frequent anchors only: one document of this task speaks for all others.
        singles = first[alone]
        whole = _named(codes, singles, WINDOW)
        by_name = np.lexsort((order[owner[singles]], whole))
        singles, whole = singles[by_name], whole[by_name]
        leads = np.diff(whole, prepend=~whole[:1]) != 0
        smallest = order[owner[singles[leads]]][np.cumsum(leads) - 1]
        settled = order[owner[singles]] > smallest
        none, one = np.zeros(len(singles), np.int64), (~settled).astype(np.int64)
        start = np.concatenate((starts, singles))
        before = np.concatenate((anchors - starts, none))
        windows = np.concatenate((windows, one))
        group = (np.concatenate((names[anchors], whole)) % np.uint64(groups)).astype(np.int64)
        # Settled places need no tree; they are spread evenly.
        group[len(starts) :][settled] = singles[settled] % groups
        sort = np.argsort(group, kind="stable")
        start, before, windows, group = start[sort], before[sort], windows[sort], group[sort]
        lengths = np.where(windows > 0, windows + WINDOW - 1, 0)
        short, is_common = _among(codes, common.value)
        short = np.where(is_common, short, SHORT_CODES).astype(np.uint16)
        places = _ranges(start, lengths)
        words, rare = short[places], codes[places[~is_common[places]]]
        cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
        word_cuts = np.concatenate(([0], np.cumsum(lengths)))[cuts]
        rare_cuts = np.concatenate(([0], np.cumsum(~is_common[places])))[word_cuts]
        text_start = np.concatenate(([0], ends[:-1] + 1))
        packed = []
        for k in range(len(cuts) - 1):
            own = slice(cuts[k], cuts[k + 1])
            texts, text = np.unique(owner[start[own]], return_inverse=True)
            packed.append((
                int(group[cuts[k]]),
                order[texts].tobytes(),
                text_id[texts].tobytes(),
                text.astype(np.int32).tobytes(),
                (start[own] - text_start[texts][text]).astype(np.int32).tobytes(),
                before[own].astype(np.uint8).tobytes(),
                windows[own].astype(np.uint8).tobytes(),
                words[word_cuts[k] : word_cuts[k + 1]].tobytes(),
                rare[rare_cuts[k] : rare_cuts[k + 1]].tobytes(),
            ))
        return pd.DataFrame(packed, columns=PACKED)

    return cut


PACKED = ["part", "order", "text_id", "text", "start", "before", "windows", "words", "rare"]
PACKED_TYPES = "part long, " + ", ".join(f"`{column}` binary" for column in PACKED[1:])


def _tree_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the sorted suffixes, and how many words each shares with the one before it."""
    sort = np.argsort(suffixes.astype(">u4").view(f"S{4 * suffixes.shape[1]}").ravel(), kind="stable")
    differ = suffixes[sort[1:]] != suffixes[sort[:-1]]
    shared = np.where(differ.any(1), differ.argmax(1), suffixes.shape[1])
    return sort, np.concatenate(([0], shared))


def find_repeats(order, start, before, windows, codes) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes and places of the windows that a smaller document also has.

    ``codes`` holds the words of all suffixes, one after the other.
    """
    lengths = np.where(windows > 0, windows + WINDOW - 1, 0)
    anchor = np.cumsum(lengths) - lengths + before
    ranks = np.append(np.unique(codes, return_inverse=True)[1] + 1, 0)
    ahead = np.arange(WINDOW)
    inside = ahead < (lengths - before)[:, None]
    sort, shared = _tree_nodes(ranks[np.where(inside, anchor[:, None] + ahead, len(codes))])
    front = np.zeros(len(start), np.uint64)
    found = [np.flatnonzero(windows == 0)], [start[windows == 0]]
    for b in range(WINDOW - ANCHOR + 1):
        if b:
            has = b <= before
            front[has] = mixed(front[has] + codes[anchor[has] - b])
        node = np.empty(len(start), np.uint64)
        node[sort] = np.cumsum(shared < WINDOW - b)
        own = np.flatnonzero((b <= before) & (before - b < windows))
        if not len(own):
            continue
        place = mixed(mixed(node[own]) + front[own])
        by_place = np.lexsort((order[own], place))
        own, place = own[by_place], place[by_place]
        leads = np.concatenate(([True], place[1:] != place[:-1]))
        repeated = own[order[own] > order[own[leads]][np.cumsum(leads) - 1]]
        found[0].append(repeated)
        found[1].append(start[repeated] + before[repeated] - b)
    return np.concatenate(found[0]), np.concatenate(found[1])


def _repeats(common) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Places in each text of a group where a repeat of ``WINDOW`` words begins."""

    def find(group: pd.DataFrame) -> pd.DataFrame:
        def joined(column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(group[column]), kind)

        order, text_id = joined("order", np.int64), joined("text_id", np.int64)
        texts = group["order"].str.len().to_numpy() // 8
        text = joined("text", np.int32) + np.repeat(np.cumsum(texts) - texts, group["text"].str.len().to_numpy() // 4)
        short = joined("words", np.uint16)
        codes = np.append(common.value, np.zeros(SHORT_CODES + 1 - len(common.value), np.uint64))[short]
        codes[short == SHORT_CODES] = joined("rare", np.uint64)
        start, before, windows = (joined(c, k).astype(np.int64) for c, k in (("start", np.int32), ("before", np.uint8), ("windows", np.uint8)))
        suffix, place = find_repeats(order[text], start, before, windows, codes)
        owner = text[suffix]
        sort = np.argsort(owner, kind="stable")
        owner, place = owner[sort], place[sort].astype(np.int32)
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        return pd.DataFrame(
            {"order": order[owner[cuts]], "text_id": text_id[owner[cuts]], "places": np.split(place, cuts[1:]) if len(cuts) else []}
        )

    return find


def _passages() -> Callable[..., tuple]:
    """Begins and ends of the passages that windows from some places on cover."""

    def cover(places: np.ndarray) -> tuple:
        places = np.unique(places)
        new = np.flatnonzero(np.diff(places, prepend=-WINDOW - 1) > WINDOW)
        last = np.append(new[1:], len(places)) - 1
        return places[new], places[last] + WINDOW

    return cover


def _cutter() -> Callable[..., tuple]:
    def cut(text: bytes | None, begins, ends) -> tuple:
        words = text.split() if text else []
        kept, at = [], 0
        for begin, end in zip(begins, ends, strict=True) if begins is not None else ():
            kept += words[at:begin]
            at = end
        kept += words[at:]
        return len(words), len(words) - len(kept), b" ".join(kept)

    return cut


def without_repeats(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", into: str = "deduplicated"
) -> DataFrame:
    """Adds ``into``: n_words, n_removed and the ``kept`` text without what smaller documents have.

    Every word goes that lies in 13 consecutive words which also occur in a document with a smaller
    ``key`` (a whole number). Words are what white space separates, and are joined again by single
    spaces. Repeats within a document stay. Rows with equal keys count as one document; so do all
    rows without a key, which come last. NULL and empty texts have no words. A column that is
    already called ``into`` is replaced; all others and all rows stay.
    """
    spark = documents.sparkSession
    # A row is known by its place in the order of documents and by its text.
    place = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("order")
    content = F.coalesce(F.xxhash64(text), F.lit(0)).alias("text_id")
    texts = documents.select(place, content, F.col(text).cast("binary").alias("text"))
    common, frequent = (spark.sparkContext.broadcast(found) for found in _frequent(texts))
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    suffixes = texts.mapInPandas(_suffixes(groups, common, frequent), PACKED_TYPES)
    places = suffixes.groupBy("part").applyInPandas(_repeats(common), "`order` long, text_id long, places array<int>")
    of_text = places.groupBy("order", "text_id").agg(F.flatten(F.collect_list("places")).alias("places"))
    passages = text_function(_passages, "begins array<int>, ends array<int>")("places").alias("p")
    removed = stored(of_text.select("order", "text_id", passages).select("order", "text_id", "p.*"), "repeats")
    if (removed.agg(F.sum(F.size("begins") + 1)).first()[0] or 0) <= BROADCAST_PASSAGES:
        removed = F.broadcast(removed)
    removed = removed.select(F.col("order").alias("__order"), F.col("text_id").alias("__text_id"), F.struct("begins", "ends").alias("__removed"))
    joined = documents.join(removed, (place == F.col("__order")) & (content == F.col("__text_id")), "left")
    cut = text_function(_cutter, "n_words long, n_removed long, kept binary")(
        F.col(text).cast("binary"), "__removed.begins", "__removed.ends"
    )
    return (
        joined.withColumn(into, cut)
        .withColumn(into, F.col(into).withField("kept", F.col(f"{into}.kept").cast("string")))
        .drop("__order", "__text_id", "__removed")
    )
