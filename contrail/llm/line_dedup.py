"""Repeated line runs, found over a suffix array of line sequences.

Every line gets an integer id and a document is the sequence of its lines.
Prefix doubling ranks the suffixes of all sequences by their first 1, 2, 4, ...
lines: each round joins the ranks of two halves and refines the order.
Suffixes that share a whole run form one interval of the suffix array.  In each
interval the first copy stays and the lines of the later ones are deleted.

Two kinds of runs are compared: the shortest with ``min_words`` words from each
line on, and the shortest that ends with each line.  Inside a longer repeated
run the first kind reaches back to its first line and the second kind on to its
last, so together they cover it whole, and no suffix is followed any deeper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import WORD, Scratch, document_key, running_total

BUCKETS = 4_096


def read_lines(documents: DataFrame, id_column: str, text_column: str, min_words: int) -> DataFrame:
    """One row per line: ``key``, ``at``, line hashes, ``words``, and the run that starts there.

    ``place`` numbers the lines that have words.  ``run`` is how many such
    lines from here on reach ``min_words`` words (null if the document ends
    before) and ``end`` is the last line of that run.  ``tail`` is how many
    such lines up to here reach ``min_words`` words (null if that is already
    the run of the line where it starts).
    """
    lines = documents.select(
        document_key(id_column, text_column).alias("key"), F.posexplode(F.split(text_column, "\n")).alias("at", "line"))
    hashed = lines.select("key", "at", F.xxhash64("line").alias("hash"), F.hash("line").alias("check"),
                          F.regexp_count("line", F.lit(WORD)).cast("long").alias("words"))
    in_order = Window.partitionBy("key").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (F.col("words") > 0).cast("long")
    placed = hashed.distinct().withColumns({"place": F.sum(filled).over(in_order), "before": F.sum("words").over(in_order) - F.col("words")})
    ahead = Window.partitionBy("key").orderBy("before").rangeBetween(0, min_words - 1)
    starts = (F.col("words") > 0) & (F.sum("words").over(ahead) >= min_words)
    runs = placed.withColumns({"run": F.when(starts, F.sum(filled).over(ahead)), "end": F.when(starts, F.max("at").over(ahead)),
                               "after": F.col("before") + F.col("words")})
    behind = Window.partitionBy("key").orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words)
    skipped_words, skipped = (F.coalesce(F.max(name).over(behind), F.lit(0)) for name in ("after", "place"))
    longer = (F.col("words") > 0) & (F.col("before") - skipped_words >= min_words)
    return runs.withColumn("tail", F.when(longer, F.col("place") - skipped)).drop("before", "after")


def ranked(suffixes: DataFrame, first: str, then: str, bucket, scratch: Scratch) -> DataFrame:
    """Replace (``first``, ``then``) by ``rank``: the start of the suffix-array interval they name.

    Only values that several suffixes share keep a rank; they are counted in
    each task before anything is shuffled.
    """
    shared = suffixes.groupBy(first, then).agg(F.count("*").alias("suffixes")).where("suffixes > 1")
    shared = scratch.save(shared.withColumn("bucket", bucket))
    ranks = running_total(shared, "bucket", [first, then], F.col("suffixes"), "rank").drop("bucket", "suffixes")
    return scratch.save(suffixes.join(ranks, [first, then]).drop(first, then))


def later_copies(runs: DataFrame, names: list[str]) -> DataFrame:
    """The runs (``key``, ``at``, ``end``) whose interval ``names`` holds an earlier one."""
    firsts = runs.groupBy(*names).agg(F.min(F.struct("key", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return runs.join(firsts, names).where(F.struct("key", "at") != F.col("first")).select("key", "at", "end")


def repeated_runs(lines: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """Later copies of line runs with at least ``min_words`` words, as (``key``, ``at``, ``end``)."""
    deepest = F.max(F.greatest("run", "tail")).over(Window.partitionBy("key"))
    suffixes = scratch.save(lines.where("words > 0").select("key", "at", "place", "end", "run", "hash", "check", deepest.alias("deepest")))
    tails = scratch.save(lines.where("tail is not null").select(
        "key", (F.col("place") - F.col("tail") + 1).alias("place"), F.col("at").alias("end"), F.col("tail").alias("run")))
    by_hash = F.shiftrightunsigned("hash", 52)  # 4,096 buckets; any fixed order of lines will do
    level = ranked(suffixes, "hash", "check", by_hash.cast("long"), scratch)
    found, depth = [later_copies(level.where("run = 1"), ["rank"])], 1
    while depth < min_words:
        level = level.where(F.col("deepest") > depth)
        if level.isEmpty():
            break
        other = level.select(F.col("key"), F.col("place").alias("other_place"), F.col("rank").alias("then"))
        # Runs between depth and twice that: two halves that overlap name them.
        due = (F.col("run") > depth) & (F.col("run") <= 2 * depth)
        ending = tails.where(due).join(level.select("key", "place", "at", "rank"), ["key", "place"])
        runs = level.where(due).select(ending.columns).unionByName(ending).withColumn("other_place", F.col("place") + F.col("run") - depth)
        runs = runs.join(other, ["key", "other_place"]).withColumnRenamed("rank", "start")
        found.append(later_copies(scratch.save(runs.select("key", "at", "end", "run", "start", "then")), ["run", "start", "then"]))
        pairs = level.withColumn("other_place", F.col("place") + depth).join(other, ["key", "other_place"]).drop("other_place")
        pairs = scratch.save(pairs.withColumnRenamed("rank", "start"))
        level = ranked(pairs, "start", "then", F.pmod(F.xxhash64("start"), F.lit(BUCKETS)), scratch)
        depth *= 2
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_repeated_lines(documents: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text",
                        output: str = "lines_removed") -> DataFrame:
    """Delete later copies of repeated line runs from the texts and add ``output``, their number of lines.

    The earliest copy, by id and then by place in the text, stays.  Shorter
    runs stay everywhere.  Blank lines neither break nor make a run.  Null
    texts stay null, a text that was all repeats becomes empty, and a row that
    is stored twice is treated as one document.  A column named ``output`` is
    replaced.
    """
    scratch = Scratch(documents.sparkSession)
    lines = scratch.save(read_lines(documents, id_column, text_column, min_words))
    copies = scratch.save(repeated_runs(lines, min_words, scratch).groupBy("key", "at").agg(F.max("end").alias("end")))
    touched = lines.select("key", "at").join(copies.select("key").distinct(), "key", "left_semi")
    reach = F.max("end").over(Window.partitionBy("key").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = touched.join(copies, ["key", "at"], "left").select("key", "at", (F.coalesce(reach, F.lit(-1)) < F.col("at")).alias("stays"))
    # One flag per line of a document, in order, to lie beside its lines.
    flags = scratch.save(marked.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "stays"))).alias("flags")))
    kept = F.filter(F.arrays_zip(F.split(text_column, "\n").alias("line"), F.col("_flags.stays").alias("stays")), lambda x: x["stays"])
    joined = documents.withColumn("_key", document_key(id_column, text_column)).join(
        flags.select(F.col("key").alias("_key"), F.col("flags").alias("_flags")).hint("shuffle_hash"), "_key", "left")
    removed = F.size(F.filter("_flags", lambda x: ~x["stays"]))
    return joined.withColumns({
        output: F.when(F.col("_flags").isNull(), 0).otherwise(removed),
        text_column: F.when(F.col("_flags").isNull(), F.col(text_column)).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n")),
    }).drop("_key", "_flags")
