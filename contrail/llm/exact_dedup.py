"""Exact duplicates by deterministic block naming.

A text without its white space is cut into blocks of fixed size.  Blocks are
brought together by content and sorted into integer names, one per distinct
block.  Adjacent names are then paired and the pairs named in the same way,
which halves the names of a document each time, until one is left.  Documents
are equal exactly when that name and their number of blocks are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import Scratch, document_key, running_total

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_CHARACTERS = 4_096
NAME_BUCKETS = 4_096


def without_white_space(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def named(parts: DataFrame, columns: list[str], scratch: Scratch) -> DataFrame:
    """``parts`` with ``name``: the place of their ``columns`` among all distinct ones, sorted.

    The distinct values are few beside the parts that repeat, and a value that
    very many parts share is combined in each task before it is shuffled.
    """
    distinct = scratch.save(parts.select(*columns).distinct().withColumn(
        "bucket", F.pmod(F.xxhash64(*columns), F.lit(NAME_BUCKETS))))
    names = running_total(distinct, "bucket", columns, F.lit(1), "name").select(
        *(F.col(c).alias(f"named_{c}") for c in columns), "name")
    same = [F.col(c).eqNullSafe(F.col(f"named_{c}")) for c in columns]
    out = scratch.save(parts.join(names, same).select("key", "at", "name"))
    scratch.drop(distinct)
    return out


def identities(documents: DataFrame, id_column: str, text_column: str, scratch: Scratch) -> DataFrame:
    """``key``, ``blocks`` and ``name`` of every distinct document; equal texts agree in the last two."""
    pieces = F.regexp_extract_all(without_white_space(text_column), F.lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), F.lit(0))
    cut = (
        documents.select(document_key(id_column, text_column).alias("key"), pieces.alias("pieces"))
        .select("key", F.posexplode_outer("pieces").alias("at", "block"))
        .select("key", F.coalesce("at", F.lit(0)).alias("at"), F.coalesce("block", F.lit("")).alias("block"))
        .withColumn("hash", F.xxhash64("block"))
    )
    # Contents meet here, once.  Afterwards the hash stands for a block, with
    # its rank by content wherever different blocks share a hash.
    shared = (
        cut.select("hash", "block").distinct()
        .groupBy("hash").agg(F.count("*").alias("contents")).where("contents > 1").select("hash")
    )
    shared = scratch.save(shared)
    parts = cut.select("key", "at", "hash", F.lit(1).alias("rank"))
    if not shared.isEmpty():
        ranks = cut.join(shared, "hash").select("hash", "block").distinct().withColumn(
            "rank", F.row_number().over(Window.partitionBy("hash").orderBy("block")))
        parts = cut.join(ranks, ["hash", "block"], "left").select("key", "at", "hash", F.coalesce("rank", F.lit(1)).alias("rank"))
    level = named(scratch.save(parts.distinct()), ["hash", "rank"], scratch)
    sizes = scratch.save(level.groupBy("key").agg(F.count("*").alias("blocks"), F.min("name").alias("name")))
    done, level = [sizes.where("blocks = 1")], scratch.save(level.join(sizes.where("blocks > 1").select("key", "blocks"), "key"))
    while not level.isEmpty():
        pairs = level.groupBy("key", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right"))
        level = named(scratch.save(pairs), ["left", "right"], scratch)
        left = level.groupBy("key").agg(F.max("at").alias("last"), F.min("name").alias("name"))
        left = scratch.save(left.join(sizes.select("key", "blocks"), "key"))
        done.append(left.where("last = 0").select("key", "blocks", "name"))
        level = scratch.save(level.join(left.where("last > 0").select("key", "blocks"), "key"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def group_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 carried: Mapping[str, Column] | None = None) -> DataFrame:
    """One narrow row per document: its id, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the longest original stays, then the one with the smallest
    id.  Null texts count as empty, and all empty texts are equal.  Null ids
    come last.  A row that is stored twice counts twice and is kept or dropped
    as one.  ``carried`` adds columns computed from the document.
    """
    scratch = Scratch(documents.sparkSession)
    carried = dict(carried or {})
    rows = documents.select(
        document_key(id_column, text_column).alias("key"), F.col(id_column).alias("id"),
        F.coalesce(F.length(text_column), F.lit(0)).alias("characters"),
        F.struct(F.lit(True), *(c.alias(n) for n, c in carried.items())).alias("carried"))
    rows = scratch.save(rows.join(identities(documents, id_column, text_column, scratch), "key"))
    best = F.min(F.struct(-F.col("characters"), F.col("id").isNull(), F.col("id").alias("id"), F.col("key").alias("key")))
    groups = rows.groupBy("blocks", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    return rows.join(groups, ["blocks", "name"]).select(
        F.col("id").alias(id_column), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("key") == F.col("best.key")).alias("kept"), *(F.col(f"carried.{n}").alias(n) for n in carried))
