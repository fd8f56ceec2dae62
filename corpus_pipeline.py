"""The corpus pipeline: from stored documents to token ids for training.

Each stage gets the documents that the one before kept, and what it returns is
written as Parquet and read again for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.bpe import encode_documents
from contrail.llm.line_dedup import drop_repeated_lines
from contrail.llm.mixing import mix_sources
from contrail.llm.near_dedup import link_near_copies
from contrail.llm.tables import Scratch, read, text_name
from contrail.llm.toxicity import learn_insults, score_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    learned = learn_insults(docs, read(spark, sf_dir, "labels"))
    return score_toxicity(docs, learned).where(F.col("toxicity") < TOXIC).select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of long line runs; texts that were nothing else go."""
    cut = drop_repeated_lines(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    A document is named by its id and text, so different texts that share an id
    or have none are told apart, and of rows that are equal in both one stays.
    A group keeps its smallest id, and a document without id only if none has one.
    """
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", text_name("text").alias("text_hash")))
    dropped = link_near_copies(keyed, id_column="_key").where(~F.col("kept")).select("_key").distinct()
    return keyed.join(dropped, "_key", "left_anti").dropDuplicates(["_key"]).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights: a document appears as often as the mix takes it."""
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return mix_sources(docs, (5, 2, 1)).where("copies > 0").select(*COLUMNS, copies).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text again."""
    # Executors still hold memory from the stages before.
    decoded = encode_documents(docs, decoded="decoded", kept_words=600_000)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("round_trip"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    scratch, docs = Scratch(spark), read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
