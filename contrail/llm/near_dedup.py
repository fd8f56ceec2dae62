"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of band keys are computed per document, A and B.  Table
(i, j) has the key (A_i, B_j), so m + m keys serve m * m tables, and two
documents meet in some table exactly when they agree in any A and in any B.
Candidates are confirmed on their full shingle sets.

Groups of copies can be huge, so pairs within a group are never listed.
Documents with equal sets are one node.  Each node is first compared with the
best connected node that it meets, which settles most of a group.  Pairs are
listed only between nodes that are still in different components, and only where
their numbers of shingles per cell, which bound the shingles that two sets can
share, allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.tables import Scratch, broadcast_if_small, find_package

SHINGLE_WORDS = 5
#: Keys in each collection, and minhashes in each key.  Documents at similarity
#: 0.75 meet with probability 0.997, at 0.8 with 0.9999, at 0.4 with 0.05.
KEYS, HASHES = 24, 5
RANDOM = np.random.default_rng(20_240_501)
MULTIPLIERS = RANDOM.integers(0, 2**32, 2 * KEYS * HASHES, np.uint32) | np.uint32(1)
OFFSETS = RANDOM.integers(0, 2**32, 2 * KEYS * HASHES, np.uint32)
MIXERS = RANDOM.integers(0, 2**64, 16, np.uint64) | np.uint64(1)
#: A set's shingles are counted in this many cells, up to ``FULL`` in each.
CELLS, FULL = 256, 127
SALTS = RANDOM.integers(0, 2**64, 2 * KEYS, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIXERS[-1]
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # both know ASCII only
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashed
    width = min(len(words), SHINGLE_WORDS)
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined += hashed[i:len(words) - width + 1 + i] * MIXERS[i]
    return np.unique(mixed(joined))


def minhashes(values: np.ndarray) -> np.ndarray:
    least = np.full(len(MULTIPLIERS), 2**32 - 1, np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1_024):
        np.minimum(least, (short[start:start + 1_024, None] * MULTIPLIERS + OFFSETS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """The keys of both collections: each joins ``HASHES`` minhashes."""
    keys = (least.astype(np.uint64).reshape(2 * KEYS, HASHES) * MIXERS[:HASHES]).sum(axis=1, dtype=np.uint64)
    return mixed(keys + SALTS).view(np.int64)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, keys, cells = [], [], [], []
        for text in batch.column(1):
            values = shingles(text.as_py())
            sizes.append(len(values))
            sets.append(xxhash.xxh3_128_digest(values.tobytes()))
            keys.append(band_keys(minhashes(values)))
            cells.append(np.bincount((values % np.uint64(CELLS)).astype(np.int64), minlength=CELLS).clip(max=FULL).astype(np.int8))
        a, b = (pa.array([k[side] for k in keys], pa.list_(pa.int64())) for side in (slice(KEYS), slice(KEYS, None)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), a, b, pa.array(cells, pa.list_(pa.int8()))],
            names=["id", "size", "set", "a", "b", "cells"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingles(text.as_py()).view(np.int64) for text in batch.column(1)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["node", "shingles"])


def shingle_sets(nodes: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """(``node``, ``shingles``) of the wanted ``nodes``, read from their whole texts."""
    wanted = texts.join(broadcast_if_small(scratch.save(nodes.select(F.col("node").alias("id")).distinct())), "id", "left_semi")
    schema = T.StructType([T.StructField("node", texts.schema["id"].dataType), T.StructField("shingles", T.ArrayType(T.LongType()))])
    return scratch.save(wanted.select("id", "text").mapInArrow(full_sets, schema).dropDuplicates(["node"]))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """The ``pairs`` (left, right) of nodes whose full shingle sets are similar enough."""
    both = (
        pairs.join(sets.select(F.col("node").alias("left"), F.col("shingles").alias("l")), "left")
        .join(sets.select(F.col("node").alias("right"), F.col("shingles").alias("r")), "right")
        .select("left", "right", F.size(F.array_intersect("l", "r")).alias("common"), (F.size("l") + F.size("r")).alias("sum"))
    )
    return scratch.save(both.where(F.col("common") >= F.lit(similarity) * (F.col("sum") - F.col("common"))).select("left", "right"))


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(``node``, ``component``) for every linked node; the component is its smallest node.

    Alternates two steps until nothing changes: neighbours above a node are
    tied to its smallest neighbour, then those below it are.
    """
    def towards_least(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        return edges.join(least, "node")

    edges, before = scratch.save(links.select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("other")).distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy("node").agg(F.min("other").alias("component")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        upper = towards_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        lower = towards_least(scratch.save(upper))
        tied = lower.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(lower.select("node", F.col("least").alias("other")))
        edges = scratch.save(tied.where("node != other").distinct())


def link_near_copies(documents: DataFrame, similarity: float = 0.75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``similarity``; the smallest id of a component
    stays.  Texts without words and rows without id are linked with nothing and
    kept.  Rows that share an id count as one document.
    """
    find_package(documents.sparkSession)
    scratch = Scratch(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([texts.schema["id"], T.StructField("size", T.LongType()), T.StructField("set", T.BinaryType()),
                           T.StructField("a", longs), T.StructField("b", longs), T.StructField("cells", T.ArrayType(T.ByteType()))])
    sketches = scratch.save(texts.mapInArrow(sketch, schema))
    linkable = sketches.where("size > 0 and id is not null")
    classes = scratch.save(linkable.groupBy("size", "set").agg(F.min("id").alias("node")))
    nodes = linkable.join(classes.select("set", F.col("node").alias("id")), ["id", "set"]).select(F.col("id").alias("node"), "size", "a", "b", "cells")

    # Nodes that meet others in a table of collection A, and how many they meet.
    entries = nodes.select("node", "size", F.explode("a").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    met = scratch.save(entries.join(shared, "bucket"))
    degree = met.groupBy("node").agg(F.sum("members").alias("degree"))
    ranked = scratch.save(met.join(degree, "node"))
    best = ranked.groupBy("bucket").agg(F.max(F.struct("degree", "node", "size")).alias("best"))
    alike = F.least("size", F.col("best.size")) >= similarity * F.greatest("size", F.col("best.size"))
    nearest = (
        ranked.join(best, "bucket").where((F.col("node") != F.col("best.node")) & alike)
        .groupBy("node").agg(F.max("best").alias("best")).select(F.col("node").alias("left"), F.col("best.node").alias("right"))
    )
    nearest = scratch.save(nearest)
    sets = shingle_sets(nearest.select(F.explode(F.array("left", "right")).alias("node")), texts, scratch)
    links = confirmed(nearest, sets, similarity, scratch)
    scratch.drop(sets)
    settled = scratch.save(components(links, scratch))

    # What is left: members of a bucket outside its largest component, against all others in it.
    now = F.coalesce("component", "node").alias("component")
    members = scratch.save(met.join(settled, "node", "left").select("bucket", "node", "size", now))
    counts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed_buckets = counts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    open_ = members.join(mixed_buckets.select("bucket", F.col("largest.component").alias("largest")), "bucket")
    # A shingle that no other open node has is in no intersection, which bounds
    # the similarity of a pair and leaves heavily edited copies without partners.
    sets = shingle_sets(open_, texts, scratch)
    own = (
        sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    open_ = open_.join(own, "node", "left").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0))).drop("own")
    open_ = scratch.save(open_.join(nodes.select("node", "a", "b", "cells"), "node"))
    left, right = open_.where("component != largest").alias("l"), open_.alias("r")
    once = (F.col("r.component") == F.col("r.largest")) | (F.col("l.node") < F.col("r.node"))
    alike = F.least("l.size", "r.size") >= similarity * F.greatest("l.size", "r.size")
    reachable = (1 + similarity) * F.least("l.common", "r.common") >= similarity * (F.col("l.size") + F.col("r.size"))
    first_shared = F.array_min(F.array_intersect("l.a", "r.a")) == F.col("l.bucket")
    # Two sets share at most the lesser count of each cell; full cells may hold more.
    smaller = F.least("l.size", "r.size")
    in_cells = F.zip_with("l.cells", "r.cells", lambda x, y: F.when(F.least(x, y) == FULL, smaller).otherwise(F.least(x, y).cast("long")))
    likely = (1 + similarity) * F.aggregate(in_cells, F.lit(0).cast("long"), lambda total, n: total + n) >= similarity * (F.col("l.size") + F.col("r.size"))
    pairs = left.join(right, (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.component") != F.col("r.component")) & once & alike & reachable
                      & F.arrays_overlap("l.b", "r.b") & first_shared & likely)
    more = confirmed(pairs.select(F.col("l.node").alias("left"), F.col("r.node").alias("right")), sets, similarity, scratch)
    found = scratch.save(components(links.unionByName(more), scratch))

    classes = classes.join(found, "node", "left").select("size", "set", F.coalesce("component", "node").alias("component"))
    joined = sketches.select("id", "size", "set").join(classes, ["size", "set"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
