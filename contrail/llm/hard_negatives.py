"""Hard negatives by exact inner products of integer vectors.

Scores of anchors and candidates come from Strassen's recursive multiplication,
tile by tile.  A first pass over the candidates keeps a heap of the best
positives per anchor.  The positives' scores then span the windows in which
negatives are hard, and a second pass keeps a heap of the best negatives per
window.  Heaps merge: those of tiles within a task, and those of tasks in Spark.

Candidates stay in their partitions.  Anchors go to them in rounds of bounded
size, so neither table is ever held whole or copied through a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import Scratch, find_package

#: Vector components of all anchors that are sent to the tasks at a time (32 MB).
ROUND_VALUES = 4_000_000
#: Rows of a tile: 1,024 anchors against 2,048 candidates make 16 MB of scores.
ANCHOR_TILE, CANDIDATE_TILE = 1_024, 2_048
#: Sides up to which tiles are multiplied directly.
DIRECT = 512
LOWEST = np.iinfo(np.int64).min


def direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The integer product; through floats, which are faster, wherever they hold all sums exactly."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if bound < 2**53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of int64 matrices by seven products of their quarters, padded by zeros to even sides."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, columns) <= DIRECT or inner < 2:
        return direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = (side // 2 for side in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class Heaps(NamedTuple):
    """The best entries of many rows, best first; free places have the lowest score."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def free(cls, rows: int, places: int) -> Heaps:
        return cls(np.full((rows, places), LOWEST), np.zeros((rows, places), np.int64))

    @classmethod
    def of_tile(cls, scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray, places: int) -> Heaps:
        """The best wanted entries of a tile whose columns ascend by id, ties to the smaller id."""
        scores, count = np.where(wanted, scores, LOWEST), scores.shape[1]
        best = np.arange(count)[None, :].repeat(len(scores), 0)
        if count > places:
            least = np.partition(scores, count - places, axis=1)[:, count - places, None]
            # All above the last place's score are in; of those equal to it, the first ones.
            above, equal = scores > least, scores == least
            equal &= equal.cumsum(axis=1) <= places - above.sum(axis=1, keepdims=True)
            best = np.nonzero(above | equal)[1].reshape(len(scores), places)
        found = cls(np.take_along_axis(scores, best, 1), ids[best])
        return found.merge(cls.free(len(scores), places), places)

    def merge(self, other: Heaps, places: int) -> Heaps:
        scores, ids = np.hstack([self.scores, other.scores]), np.hstack([self.ids, other.ids])
        # Flipped bits reverse the order without overflow.
        order = np.lexsort((ids, ~scores), axis=1)[:, :places]
        return Heaps(np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1))


class Anchors(NamedTuple):
    """A round of anchors; ``positives`` are the scores of their positives, once known."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray | None = None


def matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Rows of integers, shorter vectors padded by zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), dimensions), np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def tile_heaps(anchors: Anchors, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, places: int,
               window: tuple[int, int]) -> list[Heaps]:
    """A tile's heap of positives, or its heap of negatives for each place among the positives."""
    scores = strassen(anchors.vectors, vectors.T)
    same = anchors.labels[:, None] == labels
    if anchors.positives is None:
        return [Heaps.of_tile(scores, same & (anchors.ids[:, None] != ids), ids, places)]
    heaps, hundredfold, other = [], 100 * scores, ~same
    for positive in anchors.positives.T[:, :, None]:
        hard = other & (positive > LOWEST) & (window[0] * positive <= hundredfold) & (hundredfold <= window[1] * positive)
        heaps.append(Heaps.of_tile(scores, hard, ids, places))
    return heaps


def search(shared, places: int, window: tuple[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task that meets a partition of candidates with a round of anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        count, dimensions = anchors.vectors.shape
        tiles = [Anchors(*(None if part is None else part[i:i + ANCHOR_TILE] for part in anchors)) for i in range(0, count, ANCHOR_TILE)]
        heaps: dict[tuple[int, int], Heaps] = {}
        for batch in batches:
            batch = batch.sort_by("id") if batch.num_rows else batch
            for start in range(0, batch.num_rows, CANDIDATE_TILE):
                part = batch.slice(start, CANDIDATE_TILE)
                ids, labels = (part.column(name).to_numpy() for name in ("id", "label"))
                vectors = matrix(part.column("vector"), dimensions)
                for t, tile in enumerate(tiles):
                    for place, found in enumerate(tile_heaps(tile, ids, labels, vectors, places, window)):
                        held = heaps.get((t, place))
                        heaps[t, place] = held.merge(found, places) if held else found
        for (t, place), found in heaps.items():
            row, column = np.nonzero(found.scores > LOWEST)
            columns = tiles[t].ids[row], np.full(len(row), place), found.ids[row, column], found.scores[row, column]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "place", "id", "score"])
    return run


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                        id_column: str = "vec_id", label_column: str = "label", vector_column: str = "vector") -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score within a window.

    Both tables hold ``id_column``, ``label_column`` and integer vectors.  A
    score is the inner product.  Positives are the highest-scoring other rows
    of the anchor's label.  Negatives have other labels and between
    ``window[0]`` and ``window[1]`` per cent of the positive's score.  Ties go
    to the smaller id; where fewer qualify, all are returned.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label,
    vector or component take no part.  Of rows that share an id one counts, that
    with the smallest label and then vector.  Shorter vectors count as padded by
    zeros.  Hundredfold scores must fit into 64 bits.
    """
    spark = vectors.sparkSession
    find_package(spark)
    scratch = Scratch(spark)

    def usable(rows: DataFrame) -> DataFrame:
        row = F.struct(F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<long>").alias("vector"))
        whole = ~F.exists(vector_column, lambda x: x.isNull())
        complete = rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & whole)
        return complete.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")

    candidates, asked = scratch.save(usable(vectors)), scratch.save(usable(anchors))
    count = asked.count()
    dimensions = candidates.select("vector").unionByName(asked.select("vector")).agg(F.max(F.size("vector"))).first()[0] or 0
    rounds = -(-count * max(dimensions, 1) // ROUND_VALUES)
    schema = "anchor_id long, place long, id long, score long"
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for turn in range(rounds):
        # A round's share of the anchors: ROUND_VALUES components, as near as a hash deals them.
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == turn).toArrow().combine_chunks().sort_by("id")
        if not rows.num_rows:
            continue
        vector_rows = rows.column("vector").combine_chunks()
        sent = Anchors(rows.column("id").to_numpy(), rows.column("label").to_numpy(), matrix(vector_rows, dimensions))

        def best_of(shared, places: int) -> DataFrame:
            found = candidates.mapInArrow(search(shared, places, window), schema)
            order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
            return scratch.save(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places))

        shared = spark.sparkContext.broadcast(sent)
        chosen = best_of(shared, positives)
        shared.destroy()
        # At most `positives` scores for each anchor of the round.
        scores, held = np.full((len(sent.ids), positives), LOWEST), chosen.select("anchor_id", "rank", "score").toArrow()
        scores[np.searchsorted(sent.ids, held.column("anchor_id").to_numpy()), held.column("rank").to_numpy() - 1] = held.column("score").to_numpy()
        shared = spark.sparkContext.broadcast(sent._replace(positives=scores))
        hard = best_of(shared, negatives)
        shared.destroy()
        known = chosen.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        result = result.unionByName(hard.join(known, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
