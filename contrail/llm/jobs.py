"""Corpus jobs over stored tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.bpe import encode_documents
from contrail.llm.exact_dedup import group_copies, without_white_space
from contrail.llm.hard_negatives import mine_hard_negatives
from contrail.llm.language_id import identify_languages, learn_languages
from contrail.llm.line_dedup import drop_repeated_lines
from contrail.llm.line_quality import learn_quality, score_quality
from contrail.llm.merkle import build_manifest, prove, row_digest
from contrail.llm.mixing import mix_sources
from contrail.llm.near_dedup import link_near_copies
from contrail.llm.sharding import assign_shards
from contrail.llm.tables import read
from contrail.llm.token_counts import count_tokens, masking_edits
from contrail.llm.topk import top_k, usable
from contrail.llm.toxicity import learn_insults, score_toxicity


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 takes."""
    mixed = mix_sources(read(spark, data_dir, "documents").select("doc_id", "text", "source"), (5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    learned = learn_insults(documents, read(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(documents, learned, output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into 24 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    narrow = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(narrow, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space."""
    digest = F.sha2(without_white_space("text").cast("binary"), 256)
    return group_copies(read(spark, data_dir, "documents"), carried={"text_sha256": digest}).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents after encoding and decoding them."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    decoded = encode_documents(documents, decoded="decoded").drop("text")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of line runs of 50 words or more."""
    return drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return link_near_copies(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = learn_languages(documents.where(~held_out))
    return identify_languages(documents.drop("lang"), models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, before and after its e-mail addresses are masked."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text").withColumn("edits", masking_edits("text"))
    return count_tokens(documents, "edits").select(
        "doc_id", "n_tokens", F.greatest(F.size("edits"), F.lit(0)).alias("n_edits"), "n_tokens_edited", "encoded_again")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring vectors for every hundredth vector."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof of every document against the manifest of all, a third of them with their text in lower case."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    claimed = F.when(changed, row_digest(["doc_id", "source", "lang", "n_chars", F.translate("text", capitals, capitals.lower())]))
    manifest = build_manifest(read(spark, data_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], carried={"claimed": claimed})
    return prove(manifest, claimed=F.coalesce("carried.claimed", "leaf")).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh vector's label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, data_dir, "embeddings").where(usable("embedding")).select(
        "vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_quality(documents, read(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(documents, model, output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
