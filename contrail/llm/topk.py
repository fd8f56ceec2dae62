"""Exact top-k search by inner product with a uniform threshold, in three phases.

The dimensions are split into slices, and a slice's partial scores over a tile of
vectors form one list.  First every list gives its highest entries; only their
full scores are resolved, and the k-th best of a query's is its cutoff.  A vector
that reaches the cutoff has at least an even share of it in some slice.  So the
second phase gathers the entries with that share, and the third resolves the full
scores of those alone.

Vectors stay in their partitions.  Queries go to them in rounds of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import Scratch, find_package

SLICES = 4
#: Components of all queries that are sent to the tasks at a time (32 MB).
ROUND_VALUES = 4_000_000
#: Rows of a tile: its partial scores take 16 MB a slice.
VECTOR_TILE, QUERY_TILE = 4_096, 512
LOWEST = -(2**62)


def usable(vector: str) -> Column:
    """Vectors that are present and hold only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Rows padded by zeros; as floats where products and their sums stay exact, which lets the fast product be used."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(vectors), dimensions), np.int64)
    values[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    largest = float(np.abs(values).max(initial=0))
    return values.astype(np.float64) if largest * largest * max(dimensions, 1) < 2**52 else values


class Queries(NamedTuple):
    """A round of queries; ``cutoffs`` are the scores that their answers must reach, once known."""

    ids: np.ndarray
    vectors: np.ndarray
    cutoffs: np.ndarray | None = None


def resolve(partial: list[np.ndarray], row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The full scores of some pairs."""
    return sum((scores[row, column] for scores in partial), np.zeros(len(row), partial[0].dtype)).astype(np.int64)


def tile_pairs(queries: Queries, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The best pairs of a tile among those that its lists put forward."""
    slices = np.array_split(np.arange(vectors.shape[1]), SLICES)
    left, right = (side.astype(np.result_type(queries.vectors, vectors)) for side in (queries.vectors, vectors))
    partial = [left[:, part] @ right[:, part].T for part in slices]
    chosen = np.zeros(partial[0].shape, bool)
    for scores in partial:
        if queries.cutoffs is None:
            most = min(k + 1, len(ids))  # one more, since the query itself may be among them
            np.put_along_axis(chosen, np.argpartition(-scores, most - 1, axis=1)[:, :most], True, axis=1)
        else:
            chosen |= scores * float(SLICES) >= queries.cutoffs[:, None]
    row, column = np.nonzero(chosen & (queries.ids[:, None] != ids))
    found = pd.DataFrame({"query_id": queries.ids[row], "vec_id": ids[column], "score": resolve(partial, row, column)})
    if queries.cutoffs is not None:
        found = found[found["score"].to_numpy() >= queries.cutoffs[row]]
    return best_pairs(found, k)


def best_pairs(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best per query, each vector id once, ties to the smaller id."""
    best_first = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return best_first.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)


def search(shared, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task that meets a partition of vectors with a round of queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        tiles = [Queries(*(None if part is None else part[i:i + QUERY_TILE] for part in queries)) for i in range(0, len(queries.ids), QUERY_TILE)]
        for batch in batches:
            for start in range(0, batch.num_rows, VECTOR_TILE):
                part = batch.slice(start, VECTOR_TILE)
                ids, vectors = part.column("id").to_numpy(), matrix(part.column("vector"), queries.vectors.shape[1])
                for tile in tiles:
                    yield pa.RecordBatch.from_pandas(tile_pairs(tile, ids, vectors, k), preserve_index=False)
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
          scale: int = 1_024) -> DataFrame:
    """Each query's ``k`` highest scores: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Components count as ``floor(scale * x)``.  A query is no answer to itself,
    ties go to the smaller id, and fewer than ``k`` others give fewer rows.
    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without id; shorter vectors count as padded by zeros.  Rows
    that are stored twice count once, and an id with several vectors counts
    with the pair that scores highest.
    """
    find_package(vectors.sparkSession)
    scratch = Scratch(vectors.sparkSession)

    def whole(rows: DataFrame) -> DataFrame:
        scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
        return scratch.save(rows.where(usable(vector_column) & F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("long").alias("id"), scaled.alias("vector")).distinct())

    candidates, asked = whole(vectors), whole(queries)
    dimensions = candidates.select("vector").unionByName(asked.select("vector")).agg(F.max(F.size("vector"))).first()[0] or 1
    rounds = -(-asked.count() * dimensions // ROUND_VALUES)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    result = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for turn in range(rounds):
        # A round's share of the queries: ROUND_VALUES components, as near as a hash deals them.
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == turn).toArrow().combine_chunks().sort_by("id")
        if not rows.num_rows:
            continue
        sent = Queries(rows.column("id").to_numpy(), matrix(rows.column("vector").combine_chunks(), dimensions))

        def best_of(questions: Queries) -> DataFrame:
            shared = vectors.sparkSession.sparkContext.broadcast(questions)
            found = candidates.mapInArrow(search(shared, k), "query_id long, vec_id long, score long")
            once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            saved = scratch.save(once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
            shared.destroy()
            return saved

        # One score for each query of the round; with fewer than k others, all are answers.
        last = best_of(sent).where(F.col("rank") == k).select("query_id", "score").toArrow()
        known = dict(zip(last.column("query_id").to_pylist(), last.column("score").to_pylist()))
        cutoffs = np.array([known.get(i, LOWEST) for i in sent.ids.tolist()], np.float64)
        result = result.unionByName(best_of(sent._replace(cutoffs=cutoffs)).select("query_id", "rank", "vec_id", "score"))
    return result
