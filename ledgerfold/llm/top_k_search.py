"""Exact search for the vectors with the highest inner products, by uniform thresholds.

Vectors are scored in slices of their components, so a score is a sum of local scores. Every block
of queries meets every block of vectors in a group of its own, whose size does not depend on that of
the table, in three phases:

1. Every block lists each query's best local scores by slice. What the listed vectors score in
   all gives a cutoff that the query's k-th best result cannot lie below.
2. The highest cutoff of each query goes back to all blocks. A vector that reaches it must have
   a local score of at least the cutoff divided by the number of slices; only such are kept.
3. The remaining local scores of the kept vectors are added, and the best k are ranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.llm.common import stored

SLICES = 2
#: Vectors, or queries, of a block. Larger blocks are sent less often, as each meets fewer others.
BLOCK = 8_192
#: Queries of a block that are scored together, to bound the memory for scores.
QUERIES_AT_ONCE = 512
PAIR = ["query_block", "vector_block"]


def _packed(kind: str, width: int):
    """A column function that packs an array of numbers into bytes, filled with 0 up to ``width`` numbers."""

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(x, kind).tobytes().ljust(width * np.dtype(kind).itemsize, b"\0") for x in vectors])

    return pack


def _local_scores(queries: pd.DataFrame, vectors: pd.DataFrame, kind: str, width: int):
    """For some queries at a time: which they are, and their local scores with all vectors for each slice."""
    exact = np.float32 if kind == "int16" else np.float64
    q, v = (np.frombuffer(b"".join(rows["x"]), kind).reshape(len(rows), width).astype(exact) for rows in (queries, vectors))
    _, own, place = np.intersect1d(queries["row"], vectors["row"], return_indices=True)
    cuts = np.array_split(np.arange(width), SLICES)
    for begin in range(0, len(q), QUERIES_AT_ONCE):
        some = slice(begin, begin + QUERIES_AT_ONCE)
        scores = [q[some, cut] @ v[:, cut].T for cut in cuts]
        here = (own >= begin) & (own < begin + QUERIES_AT_ONCE)
        for local in scores:
            local[own[here] - begin, place[here]] = -np.inf
        yield some, scores


def _blocks(rows: DataFrame, side: str, count: int, other: str, others: int) -> DataFrame:
    """Rows dealt to ``count`` blocks, each repeated for every block of the other side."""
    block: Column = F.pmod(F.xxhash64("row"), F.lit(count)).alias(side)
    return rows.select("*", block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))


def highest_inner_products(
    vectors: DataFrame, k: int = 20, *, every: int = 20, scale: int = 64, key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows for each row whose key ``every`` divides.

    Scores are inner products of the components times ``scale``, rounded down. Ties go to the
    smaller key. Vectors that are NULL or hold NULL, NaN or infinity take no part, nor do rows
    without a key. Repeated rows are rows of their own. Shorter vectors count as filled with 0.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
        .where(sound)
        .select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), whole.alias("x")),
        "vectors",
    )
    is_query = F.col("id") % every == 0
    largest = F.greatest(F.abs(F.array_max("x").cast("double")), F.abs(F.array_min("x").cast("double")))
    found = rows.agg(
        F.count("*").alias("rows"), F.count_if(is_query).alias("queries"), F.max(F.size("x")).alias("width"),
        F.max(largest).alias("largest"),
    ).first()
    width = found.width or 0
    # Sums of whole numbers below 2 ** 24 are exact in single precision, which takes half the time.
    kind = "int16" if width * (found.largest or 0) ** 2 < 2**24 else "float64"
    rows = rows.withColumn("x", _packed(kind, width)("x"))
    n_vectors, n_queries = (max(1, -(-n // BLOCK)) for n in (found.rows, found.queries))
    candidates = _blocks(rows, "vector_block", n_vectors, "query_block", n_queries).groupBy(*PAIR)

    def cutoffs(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        best = np.full(len(queries), -np.inf)
        if len(vectors) > k:
            for some, scores in _local_scores(queries, vectors, kind, width):
                for local in scores:
                    listed = np.argpartition(local, -k, axis=1)[:, -k:]
                    total = sum(np.take_along_axis(part, listed, 1) for part in scores)
                    best[some] = np.maximum(best[some], total.min(1))
        return pd.DataFrame({"row": queries["row"], "cutoff": best})

    queries = rows.where(is_query)
    lowest = (
        _blocks(queries, "query_block", n_queries, "vector_block", n_vectors)
        .groupBy(*PAIR)
        .cogroup(candidates)
        .applyInPandas(cutoffs, "row long, cutoff double")
        .groupBy("row")
        .agg(F.max("cutoff").alias("cutoff"))
    )

    def results(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        ids, rows_of, cutoff_of = (queries[c].to_numpy() for c in ("id", "row", "cutoff"))
        parts = [pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        for some, scores in _local_scores(queries, vectors, kind, width):
            cutoff = cutoff_of[some]
            enough = np.logical_or.reduce([local >= cutoff[:, None] / SLICES for local in scores])
            query, place = np.nonzero(enough)
            score = sum(local[query, place] for local in scores)
            keep = (score >= cutoff[query]) & np.isfinite(score)
            query, vec_id, score = query[keep], vectors["id"].to_numpy()[place[keep]], score[keep]
            order = np.lexsort((vec_id, -score, query))
            query, vec_id, score = query[order], vec_id[order], score[order]
            top = np.arange(len(query)) - np.searchsorted(query, query) < k
            query = query[top]
            parts.append(
                pd.DataFrame(
                    {
                        "row": rows_of[some][query],
                        "query_id": ids[some][query],
                        "vec_id": vec_id[top],
                        "score": score[top].astype(np.int64),
                    }
                )
            )
        return pd.concat(parts)

    bounded = stored(queries.join(lowest, "row"), "cutoffs")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (
        _blocks(bounded, "query_block", n_queries, "vector_block", n_vectors)
        .groupBy(*PAIR)
        .cogroup(candidates)
        .applyInPandas(results, "row long, query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
