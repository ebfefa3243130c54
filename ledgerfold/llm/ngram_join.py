"""Joining texts whose sets of word n-grams are similar, exactly, with pivots.

One minus the Jaccard similarity is a metric. Two texts within ``radius`` of each other must
share one of their first n-grams in a global order (rare ones first), so those n-grams are
anchors around which texts meet. In each anchor's cell one text is the pivot, and all others
are measured against it. This splits the cell into regions: what is within the radius is
linked, and the rest stays open. New pivots divide what is left, and in the end the open pairs
are measured themselves, so that no link is missed. Small sketches, whose distance is never
larger than that of the sets, spare most measurements.

Equal sets count as one from the start, and texts that are already connected are not
compared again to find the groups. So a large group of copies costs a few links for each, not
one for each pair. If every text's links are asked for, all sets of a group are then compared,
block by block, and only their numbers of links leave a block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.llm.common import broadcast_if_small, stored, text_function
from ledgerfold.llm.components import connected_components

#: Words of an n-gram, and least similarity of linked texts in hundredths, unless told otherwise.
N = 4
PERCENT = 85
#: Share of the texts, and their least number, from which the frequent n-grams are learned.
#: The order of n-grams affects speed, not results.
ORDER_SHARE = 0.05
ORDER_MIN_SAMPLE = 5_000
ORDER_MIN_TEXTS = 3
FREQUENT_NGRAMS = 2_000_000
#: Bits of the parity sketch of a set, and of a second one that larger sets have besides.
SKETCH_BITS = 1_024
WIDE_SKETCH_BITS = 16_384
WIDE_FROM = 500
PIVOT_ROUNDS = 2
#: Earlier anchors that each set remembers, so that two sets that share many meet at few of them.
EARLIER_ANCHORS = 4
#: N-grams of a block of sets whose links are counted together, and the least that a set counts for.
BLOCK_NGRAMS = 500_000
SET_NGRAMS = 1_000
#: N-grams that are compared at once in a block.
COLUMNS = 4_096
#: Words whose hashes a Python worker remembers.
REMEMBERED = 100_000

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


class Shingler:
    """Sorted 64-bit hashes of the distinct n-grams of a text's words, A-Z lower-cased.

    A text of fewer than ``n`` words has one, the whole sequence.
    """

    def __init__(self, n: int):
        self.n = n
        self.known: dict[bytes, int] = {}

    def shingles(self, text: bytes | None) -> np.ndarray:
        words = text.lower().split() if text else []
        if not words:
            return np.empty(0, np.uint64)
        known = self.known
        if new := [w for w in set(words) if w not in known]:
            if len(known) > REMEMBERED:
                known.clear()
                new = set(words)
            known.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
        hashes = np.array([known[w] for w in words], np.uint64)
        n = min(self.n, len(hashes))
        mixed = np.full(len(hashes) - n + 1, n, np.uint64)
        for k in range(n):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[0] + hashes[k : len(hashes) - n + 1 + k]
            mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX[1]
        return np.unique((mixed ^ (mixed >> np.uint64(31))) * _MIX[2])


def set_id(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def parity_sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Whether each of ``bits`` equal hash ranges holds an odd number of n-grams, as bits of longs.

    Every n-gram that only one of two sets has turns one bit, so the sketches of two sets
    differ in no more bits than the sets do in n-grams.
    """
    ranges = (shingles >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
    odd = np.bincount(ranges, minlength=bits) % 2 == 1
    return np.packbits(odd).view(np.int64)


def _frequent(texts: DataFrame, total: int, n: int) -> np.ndarray:
    """The n-grams that occur in most texts of a sample, ``FREQUENT_NGRAMS`` at most."""
    share = int(1_000_000 * min(1.0, max(ORDER_SHARE, ORDER_MIN_SAMPLE / max(1, total))))

    def make():
        shingler = Shingler(n)

        def one(text: bytes | None):
            shingles = shingler.shingles(text)
            return (shingles[: len(shingles) // 3 + 1].view(np.int64),)

        return one

    sample = texts.where(F.pmod(F.xxhash64("text_id", F.lit(1)), F.lit(1_000_003)) < share)
    found = sample.select(text_function(make, "shingles array<long>")("text").alias("found"))
    counted = found.select(F.explode("found.shingles").alias("shingle")).groupBy("shingle").count()
    least = ORDER_MIN_TEXTS
    counted = stored(counted.where(F.col("count") >= least), "frequent")
    while counted.where(F.col("count") >= least).count() > FREQUENT_NGRAMS:
        least *= 2
    common = counted.where(F.col("count") >= least).select("shingle").toPandas()["shingle"]
    return np.sort(common.to_numpy(np.int64).astype(np.uint64))


def _signed(texts: DataFrame, frequent: np.ndarray, n: int, percent: int) -> DataFrame:
    """Set id, size and anchors of every text."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def make():
        shingler, common = Shingler(n), shared.value

        def one(text: bytes | None):
            shingles = shingler.shingles(text)
            size = len(shingles)
            if not size:
                return None, 0, []
            often = np.zeros(size, bool)
            if len(common):
                often = common[np.searchsorted(common, shingles).clip(max=len(common) - 1)] == shingles
            ordered = np.concatenate((shingles[~often], shingles[often]))
            needed = -(-percent * size // 100)
            return set_id(shingles), size, ordered[: size - needed + 1].view(np.int64)

        return one

    signature = text_function(make, "set long, size long, anchors array<long>")
    return texts.select("key", "text_id", signature("text").alias("s")).select("key", "text_id", "s.*")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two texts that share an anchor can be similar enough, by size and place.

    If the anchor is the first n-gram that they share, they share no more than what follows it
    in either; as much as the similarity asks for must be left.
    """
    size_a, size_b, at_a, at_b = (F.col(f"{t}.{c}") for c in ("size", "at") for t in (a, b))
    left = F.least(size_a - at_a, size_b - at_b)
    return (left * (100 + percent) >= percent * (size_a + size_b)) & (
        F.least(size_a, size_b) * 100 >= percent * F.greatest(size_a, size_b)
    )


def _sketches_allow(one: Column, other: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of ``sizes`` n-grams together can link, by the bits in which they differ."""
    turned = F.aggregate(
        F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits
    )
    return (sizes - turned) * (100 + percent) >= 2 * percent * sizes


def _cells(signatures: DataFrame, percent: int) -> DataFrame:
    """(anchor, set, size, at, alone) of the sets that may link to another one at that anchor.

    ``alone`` counts the set's anchors at which it meets no other. An original has few of them,
    while each changed word of a copy adds some.
    """
    sets = signatures.where("set is not null").dropDuplicates(["set"])
    placed = sets.select("set", F.col("size").cast("int").alias("size"), F.posexplode("anchors").alias("at", "anchor"))
    row = Window.partitionBy("anchor").orderBy("set")
    met = (
        placed.select("*", F.lag("set").over(row).alias("before"), F.lead("set").over(row).alias("after"))
        .where("before is not null or after is not null")
        .drop("before", "after")
    )
    met = stored(met, "cells")
    partner = (F.col("a.anchor") == F.col("b.anchor")) & (F.col("a.set") != F.col("b.set")) & _may_link("a", "b", percent)
    cells = met.alias("a").join(met.alias("b"), partner, "left_semi")
    anchors = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    return stored(cells.withColumn("alone", anchors - F.count("*").over(Window.partitionBy("set"))), "cells")


def _with_earlier_anchors(cells: DataFrame) -> DataFrame:
    """``cells`` with the last few anchors that each set has before this one.

    Two sets that have one of them in common meet there already: an earlier anchor leaves more
    n-grams to share, so whatever lets them meet at this one also does at that one.
    """
    before = Window.partitionBy("set").orderBy("at").rowsBetween(-EARLIER_ANCHORS, -1)
    return cells.withColumn("earlier", F.collect_list("anchor").over(before))


def _shingles_of(texts: DataFrame, signatures: DataFrame, cells: DataFrame, n: int) -> DataFrame:
    """(set, shingles) of the sets in ``cells``, made again from one text of each."""
    one_row = F.min(F.struct("text_id", "key")).alias("row")
    wanted = signatures.join(cells.select("set").distinct(), "set", "left_semi").groupBy("set").agg(one_row)
    wanted = broadcast_if_small(stored(wanted.select("set", "row.*"), "wanted")).alias("w")
    same = (F.col("t.text_id") == F.col("w.text_id")) & F.col("t.key").eqNullSafe(F.col("w.key"))

    def make():
        shingler = Shingler(n)

        def one(text: bytes | None):
            shingles = shingler.shingles(text)
            size = len(shingles)
            wide = parity_sketch(shingles, WIDE_SKETCH_BITS) if size >= WIDE_FROM else None
            return size, parity_sketch(shingles, SKETCH_BITS), wide, shingles.view(np.int64)

        return one

    found = texts.alias("t").join(wanted, same).select("w.set", "t.text")
    made = text_function(make, "size long, sketch array<long>, wide array<long>, shingles array<long>")("text").alias("s")
    return stored(found.select("set", made).select("set", "s.*"), "shingles")


def _side_by_side(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """The ``pairs`` (a, b) with the sizes of both sets together, and ``column`` of each."""
    lefts = sets.join(broadcast_if_small(pairs), F.col("set") == F.col("a"))
    others = broadcast_if_small(pairs.select("b").distinct())
    rights = sets.join(others, F.col("set") == F.col("b"), "left_semi")
    return (
        lefts.select("a", "b", F.col("size").alias("size_a"), F.col(column).alias("left"))
        .join(rights.select(F.col("set").alias("b"), F.col("size").alias("size_b"), F.col(column).alias("right")), "b")
        .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "left", "right")
    )


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that link.

    The small sketches rule out most others; the n-grams themselves decide the rest.
    """
    near = stored(pairs, "pairs")
    allowed = F.coalesce(_sketches_allow(F.col("left"), F.col("right"), F.col("sizes"), percent), F.lit(True))
    for sketch in ("sketch", "wide"):
        near = stored(_side_by_side(near, sets, sketch).where(allowed).select("a", "b"), "near")
    common = F.size(F.array_intersect("left", "right"))
    linked = _side_by_side(near, sets, "shingles").where(
        common * (100 + percent) >= percent * F.col("sizes")
    )
    return stored(linked.select("a", "b"), "linked")


def _link_counter(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Counts the texts that link to each set, of two different blocks or, its own included, of one."""

    def count(sets: pd.DataFrame) -> pd.DataFrame:
        size, part = sets["size"].to_numpy(), sets["part"].to_numpy()
        _, column, times = np.unique(np.concatenate(sets["shingles"].to_list()), return_inverse=True, return_counts=True)
        # N-grams of one set only are in no intersection.
        shared = times > 1
        row, column = np.repeat(np.arange(len(sets)), size)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)))
        for first in range(0, int(shared.sum()), COLUMNS):
            begin, end = np.searchsorted(column, (first, first + COLUMNS))
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[row[begin:end], column[begin:end] - first] = 1
            common += has @ has.T
        linked = common * (100 + percent) >= percent * (size[:, None] + size)
        np.fill_diagonal(linked, True)
        if part.min() < part.max():
            linked &= part[:, None] != part
        return pd.DataFrame({"set": sets["set"], "linked": linked @ sets["copies"].to_numpy()})

    return count


def _link_counts(signatures: DataFrame, groups: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """(set, component, n_links) of the sets whose texts link to others, copies included.

    Links never leave a component, so its sets are dealt to blocks and every two blocks meet.
    """
    copies = signatures.where("set is not null").groupBy("set").agg(
        F.count("*").alias("copies"), F.max("size").alias("size")
    )
    known = stored(copies.join(groups, "set", "left").where("copies > 1 or component is not null"), "copies")
    members = known.where("component is not null")
    weight = F.sum(F.greatest("size", F.lit(SET_NGRAMS)))
    blocks = members.groupBy("component").agg(F.ceil(weight / BLOCK_NGRAMS).cast("int").alias("blocks"))
    placed = members.join(broadcast_if_small(blocks), "component").select(
        "set", "component", "copies", "blocks", F.pmod(F.xxhash64("set"), "blocks").cast("int").alias("part")
    )
    met = (
        shingles.select("set", "size", "shingles")
        .join(broadcast_if_small(placed), "set")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .select("component", "low", "high", "set", "part", "copies", "size", "shingles")
    )
    counted = met.groupBy("component", "low", "high").applyInPandas(_link_counter(percent), "set long, linked long")
    linked = stored(counted, "link-counts").groupBy("set").agg(F.sum("linked").alias("linked"))
    # A text does not link to itself.
    n_links = (F.coalesce("linked", "copies") - 1).alias("n_links")
    return stored(known.join(linked, "set", "left").select("set", "component", n_links), "link-counts")


def similar_texts(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", n: int = N, percent: int = PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """(``key``, n_shingles, component) for every row of ``documents``.

    Texts link when their sets of ``n``-grams of words have a Jaccard similarity of ``percent``
    hundredths or more.
    ``component`` is the smallest key that links lead to, its own included. NULL and empty
    texts and those of white space have no n-grams and link with nothing. Rows with equal
    texts link, whatever their keys; rows without a key take part, and if no key is known in
    their component it is NULL. With ``count_links``, n_links tells how many other rows each row
    links with.
    """
    # The text's hash names it, since keys may be NULL or repeated.
    texts = documents.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.col(text).cast("binary").alias("text")
    )
    signatures = stored(_signed(texts, _frequent(texts, texts.count(), n), n, percent), "signatures")
    cells = _cells(signatures, percent)
    shingles = _shingles_of(texts, signatures, cells, n)
    links = None
    groups = cells.select(F.col("set").alias("node"), F.col("set").alias("component")).limit(0)
    for turn in range(PIVOT_ROUNDS + 1):
        grouped = cells.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn(
            "component", F.coalesce("component", "set")
        )
        if turn < PIVOT_ROUNDS:
            # First the likely originals, to which their copies are closer than to one another.
            chance = F.xxhash64("set", F.lit(turn))
            order = F.struct("alone", chance) if turn == 0 else chance
            pivots = (
                grouped.groupBy("anchor")
                .agg(
                    F.min_by(F.struct("set", "size", "at", "component"), order).alias("pivot"),
                    (F.min("component") < F.max("component")).alias("open"),
                )
                .where("open")
                .select("anchor", "pivot.*")
            )
            allowed = F.lit(True)
        else:
            # All that is still open. The sketches keep unlike texts of one anchor from pairing up.
            grouped = pivots = _with_earlier_anchors(grouped).join(shingles.select("set", "sketch"), "set")
            allowed = (
                (F.col("a.set") < F.col("b.set"))
                & ~F.arrays_overlap("a.earlier", "b.earlier")
                & _sketches_allow(F.col("a.sketch"), F.col("b.sketch"), F.col("a.size") + F.col("b.size"), percent)
            )
        met = grouped.alias("a").join(
            pivots.alias("b"),
            (F.col("a.anchor") == F.col("b.anchor"))
            & (F.col("a.component") != F.col("b.component"))
            & _may_link("a", "b", percent)
            & allowed,
        )
        pairs = met.select(F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b")).distinct()
        found = _links(pairs, shingles, percent)
        links = found if links is None else links.union(found)
        groups = connected_components(links)
    groups = groups.withColumnRenamed("node", "set")
    if count_links:
        groups = _link_counts(signatures, groups, shingles, percent)
    named = signatures.join(groups, "set", "left").withColumn(
        "component", F.coalesce("component", "set")
    )
    smallest = named.where("component is not null").groupBy("component").agg(F.min("key").alias("smallest"))
    return named.join(smallest, "component", "left").select(
        F.col("key").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("smallest")).alias("component"),
        *[F.coalesce("n_links", F.lit(0)).alias("n_links")] * count_links,
    )
