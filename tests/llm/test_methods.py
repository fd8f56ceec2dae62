"""What the operators spare: full scores in vector search, encoding in token counts."""

from __future__ import annotations

import gc
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from contrail.llm import topk
from contrail.llm.bpe import Codec, Vocabulary, default_vocabulary, encode_documents
from contrail.llm.token_counts import SHORT_WORD, CountTree, ShortWordCodec, count_tokens


def test_full_scores_are_resolved_for_few_pairs_only(monkeypatch):
    rng = np.random.default_rng(5)
    vectors, ids = rng.integers(-500, 500, (4_000, 32)).astype(np.float64), np.arange(4_000)
    queries, resolved, resolve = topk.Queries(ids[:50], vectors[:50]), [], topk.resolve

    def counted(partial, row, column):
        resolved.append(len(row))
        return resolve(partial, row, column)

    monkeypatch.setattr(topk, "resolve", counted)
    first = topk.tile_pairs(queries, ids, vectors, 10)
    cutoffs = first.groupby("query_id")["score"].min().to_numpy(np.float64)
    found = topk.tile_pairs(queries._replace(cutoffs=cutoffs), ids, vectors, 10)
    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (found["score"].to_numpy().reshape(50, 10) == -np.sort(-scores, axis=1)[:, :10]).all()
    assert resolved[0] <= 50 * 11 * topk.SLICES and sum(resolved) < 0.5 * scores.size


def test_later_edits_encode_only_what_they_touch(spark):
    words = "amber basin cedar delta ember fjord grove haven inlet jetty".split()
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(words) + str(rng.randrange(90)) for _ in range(n))) for i, n in enumerate([0, 1, 500, 3_000])] + [(9, None)]
    counted = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), keep=True)
    for turn in range(3):
        edit = F.struct(F.lit(40 * turn).alias("start"), F.lit(40 * turn + 9).alias("end"), F.lit(f" new{turn} ").alias("replacement"))
        overlapping = F.struct(F.lit(40 * turn + 3).alias("start"), F.lit(40 * turn + 5).alias("end"), F.lit("left out").alias("replacement"))
        before = {r.doc_id: r.edited_text for r in counted.collect()}
        edited = counted.select("doc_id", F.col("edited_text").alias("text"), "segments", F.when(
            F.length("edited_text") > 200, F.array(edit, overlapping)).alias("edits"))
        counted = count_tokens(edited, "edits", segments_column="segments", keep=True).cache()
        fresh = {r.doc_id: r.n_tokens for r in count_tokens(counted.select("doc_id", F.col("edited_text").alias("text"))).collect()}
        for r in counted.collect():
            text = before[r.doc_id]
            want = text[:40 * turn] + f" new{turn} " + text[40 * turn + 9:] if len(text) > 200 else text
            assert r.edited_text == want and r.n_tokens_edited == fresh[r.doc_id]
            assert r.encoded_again < 2_000 and (r.encoded_again > 0) == (len(text) > 200)


def test_kept_segments_are_not_encoded():
    with open(default_vocabulary(), encoding="utf-8") as file:
        codec = Codec(Vocabulary(file.read()))
    text, encoded, encode = "amber basin " * 2_000, [], codec.encode
    codec.encode = lambda part: encoded.append(len(part)) or encode(part)
    sizes = [dict(characters=c, tokens=t) for c, t in CountTree(text, codec).sizes()]
    assert sum(encoded) == len(text)
    encoded.clear()
    tree = CountTree(text, codec, sizes)
    assert encoded == []
    tree.edit(600, 605, "cedar")
    assert 0 < sum(encoded) < 2_000 and tree.tokens[1] == len(encode(text[:600] + "cedar" + text[605:]))
    assert CountTree(text[1:], codec, sizes).tokens[1] == len(encode(text[1:]))


def test_short_words_get_the_tokens_of_the_queue():
    with open(default_vocabulary(), encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    queued, scanned, draw = Codec(vocabulary), ShortWordCodec(vocabulary), random.Random(4)
    # Made-up words, some longer than what is scanned.
    words = ["", "a", "aaaaaaaa", "é" * SHORT_WORD] + [
        "".join(draw.choices(" aeinorsthé的🙂1", k=draw.randint(1, SHORT_WORD + 9))) for _ in range(5_000)]
    assert [scanned.merge(word) for word in words] == [queued.merge(word) for word in words]


def test_forgotten_words_get_the_same_ids():
    with open(default_vocabulary(), encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    small, large = Codec(vocabulary, kept=40), Codec(vocabulary)
    for turn in range(300):
        text = " ".join(f"amber{(turn * n) % 97} basin" for n in range(9))
        assert small.encode(text) == large.encode(text)
        assert len(small.words) + len(small.words.earlier) <= 42


def test_workers_drop_the_vocabulary_when_they_turn_to_other_work(spark):
    texts = spark.range(0, 64, 1, 16).selectExpr("id as doc_id", "concat('amber basin ', id) as text")
    assert encode_documents(texts).where("size(token_ids) > 0").count() == 64

    def codecs(batches):
        gc.collect()
        for batch in batches:
            held = sum(type(thing).__name__ == "Codec" for thing in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"held": [held] * batch.num_rows})

    assert texts.select("doc_id").mapInArrow(codecs, "held long").where("held > 0").count() == 0
