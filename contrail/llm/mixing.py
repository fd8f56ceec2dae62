"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash.  A source gives as many whole passes over its
documents as fit its budget, and the rest of the budget as the documents whose
hash lies below a threshold.  The threshold comes from sums of sizes per hash
bucket: the bucket in which the budget runs out is split into finer buckets,
and only its documents are summed again.  Budgets are nested: the documents of
a smaller budget are also in every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import WORD, Scratch, broadcast_if_small

#: Bits of the hash that each refinement looks at; the last one takes all that are left.
LEVELS = (10, 14, 39)


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Budgets per source: a share by weight, at most ``max_passes`` times the source.

    ``sizes`` has (source, source_size).  Weights repeat over the sources in code
    point order, null last.  What a full source leaves is shared again by weight.
    Taking sources in the order of capacity per weight, the words per unit of
    weight that those from one on would get rise while sources are full and
    fall after, so the highest is the level that all open sources reach.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    index = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), index + 1))
    everything = Window.partitionBy()
    by_capacity = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_capacity.rowsBetween(Window.unboundedPreceding, -1), by_capacity.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        weighted.withColumn("cap", F.col("source_size") * float(max_passes))
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def thresholds(sized: DataFrame, targets: DataFrame, scratch: Scratch) -> DataFrame:
    """Per source: whole ``passes`` and the ``threshold`` below which hashes give one more.

    ``sized`` has (source, hash, size) with hashes of 63 bits.  The document at
    the threshold is taken if that brings the sum closer to the budget.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    open_ = targets.withColumn("passes", passes).select(
        "*", (F.col("target") - F.col("passes") * F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("prefix"))
    shift = 63
    for bits in LEVELS:
        shift -= bits
        bucket = F.shiftright("hash", shift)
        edge = broadcast_if_small(open_.select(F.col("source").alias("edge_source"), "prefix", "left"))
        inside = sized.join(edge, F.col("source").eqNullSafe(F.col("edge_source"))
                            & (F.shiftright("hash", shift + bits) == F.col("prefix"))) if shift + bits < 63 else sized.join(
            edge, F.col("source").eqNullSafe(F.col("edge_source")))
        sums = inside.groupBy("source", "left", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        after = sums.withColumn("so_far", so_far)
        # The first bucket that the budget doesn't cover; none if it covers all.
        found = after.where(F.col("so_far") > F.col("left")).groupBy("source").agg(
            F.min(F.struct("bucket", "so_far", "size")).alias("edge"))
        joined = open_.alias("o").join(found.alias("f"), F.col("o.source").eqNullSafe(F.col("f.source")), "left")
        open_ = scratch.save(joined.select(
            "o.source", "o.source_size", "o.target", "o.passes",
            F.when(F.col("edge").isNotNull(), F.col("left") - (F.col("edge.so_far") - F.col("edge.size"))).otherwise(F.col("left")).alias("left"),
            F.coalesce("edge.bucket", F.shiftleft(F.col("prefix") + 1, bits)).alias("prefix"),
            F.coalesce("edge.size", F.lit(0)).alias("edge_size")))
    closer = (F.col("edge_size") > 0) & (F.col("left") * 2 > F.col("edge_size"))
    return open_.select("source", "source_size", "target", "passes",
                        F.when(closer, F.col("prefix") + 1).otherwise(F.col("prefix")).alias("threshold"))


def mix_sources(documents: DataFrame, weights: Sequence[float], max_passes: int = 3, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every document.

    The mix takes ``copies`` (0 to ``max_passes``) of each document, so that a
    source's words come within half a document of its target.  The null source
    is a source like others.  Documents without words have size 0 and take no
    part in the sums.  Rows without id are told apart by their text, and rows
    equal in both are taken together.  Columns with the new names are replaced.
    """
    scratch = Scratch(documents.sparkSession)
    text_if_needed = F.when(F.col(id_column).isNull(), F.col(text_column))
    keyed = documents.select(
        F.col(source_column).alias("source"), word_count(text_column).alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_column, text_if_needed), 1).alias("hash"))
    sized = scratch.save(keyed)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    chosen = thresholds(sized, scratch.save(source_targets(totals, weights, max_passes)), scratch)
    chosen = broadcast_if_small(scratch.save(chosen)).select(F.struct(F.col("source"), "source_size", "target", "passes", "threshold").alias("_mix"))
    hash_ = F.shiftrightunsigned(F.xxhash64(id_column, text_if_needed), 1)
    copies = F.col("_mix.passes") + (hash_ < F.col("_mix.threshold")).cast("long")
    joined = documents.join(chosen, F.col(source_column).eqNullSafe(F.col("_mix.source")))
    return joined.withColumns({
        "size": word_count(text_column), "source_size": F.col("_mix.source_size"), "target": F.col("_mix.target"),
        "copies": F.least(copies, F.lit(max_passes)),
    }).drop("_mix")
