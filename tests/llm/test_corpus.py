"""Each corpus operator against a brute-force version, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm.bpe import decode_documents, default_vocabulary, encode_documents
from contrail.llm.exact_dedup import group_copies
from contrail.llm.language_id import identify_languages, learn_languages
from contrail.llm.line_dedup import drop_repeated_lines
from contrail.llm.mixing import mix_sources
from contrail.llm.near_dedup import link_near_copies
from contrail.llm.sharding import assign_shards
from contrail.llm.token_counts import count_tokens, masking_edits
from contrail.llm.topk import top_k
from contrail.llm.toxicity import learn_insults, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string, name string, kept string"
WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll larch meadow north ocean prairie quarry ridge shore".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def table(spark, rows):
    """Documents (id, text[, lang, source]) beside columns whose names clash with those of operators."""
    full = [(*row, *(None,) * (4 - len(row)), "s", None, "k") for row in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


ODD = [(900, None), (901, ""), (902, " \n\t "), (None, "no id here"), (None, None), (903, "one"), (904, "one"), (904, "one"), (905, "x" * 90_000)]


def text_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies_match_all_pairs(spark):
    rng, rows = random.Random(3), list(ODD)
    for group in range(12):
        base = prose(group, 120).split()
        for copy in range(8):
            words = list(base)
            for _ in range(copy % 5):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            rows.append((group * 10 + copy, " ".join(words)))
    got = {r.doc_id: r for r in link_near_copies(table(spark, rows)).collect() if r.doc_id is not None}
    sets = {i: text_set(t) for i, t in rows if i is not None}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    assert {i: r.component_id for i, r in got.items()} == component
    assert all(r.n_shingles == len(sets[i]) and r.kept == (i == component[i]) for i, r in got.items())


def test_large_group_of_edited_copies_matches_all_pairs(spark):
    """2,000 copies of one text with up to 45 of 150 words changed: most are linked, many just fail to be."""
    rng, base, rows = random.Random(8), prose(99, 150).split(), []
    for i in range(2_000):
        words = list(base)
        for at in rng.sample(range(150), rng.randrange(46) if i % 4 else 3):
            words[at] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
    sets = [text_set(text) for _, text in rows]
    numbers = {shingle: n for n, shingle in enumerate(sorted(set().union(*sets)))}
    holds = np.zeros((len(sets), len(numbers)), np.float32)
    for i, shingles in enumerate(sets):
        holds[i, [numbers[shingle] for shingle in shingles]] = 1
    common, sizes = holds @ holds.T, holds.sum(axis=1)
    linked = 100 * common >= 75 * (sizes[:, None] + sizes - common)
    component = np.arange(len(sets))
    while ((least := np.array([component[row].min() for row in linked])) != component).any():
        component = least
    got = {r.doc_id: r.component_id for r in link_near_copies(table(spark, rows)).collect()}
    assert got == dict(enumerate(component.tolist()))
    assert 200 < len(set(got.values())) < 1_800


def test_pairs_close_to_the_threshold_are_found(spark):
    rng, rows, alike = random.Random(9), [], []
    for pair in range(400):
        words = prose(1_000 + pair, 200).split()
        edited = list(words)
        for at in rng.sample(range(200), 5):
            edited[at] = f"edit{rng.random()}"
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(edited))]
        a, b = text_set(rows[-2][1]), text_set(rows[-1][1])
        if 0.75 <= len(a & b) / len(a | b) < 0.8:
            alike.append(2 * pair + 1)
    got = {r.doc_id: r.component_id for r in link_near_copies(table(spark, rows)).collect()}
    assert len(alike) > 200 and sum(got[i] == i - 1 for i in alike) >= 0.99 * len(alike)


def test_pipeline_keeps_one_row_of_each_group_of_near_copies(spark):
    first, clean, twice, nameless = (prose(seed, 100) for seed in range(4))
    rows = [(1, first), (2, first + " edited"), (2, clean), (3, twice), (3, twice), (None, nameless), (None, nameless), (None, nameless + " edited"),
            (None, first + " again"), (4, None), (5, "")]
    docs = table(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    unnamed = [text for i, text in got if i is None]
    assert len(unnamed) == 1 and unnamed[0] in (nameless, nameless + " edited")
    assert sorted((i, t or "") for i, t in got if i is not None) == [(1, first), (2, clean), (3, twice), (4, ""), (5, "")]


def test_exact_copies_match_grouping_by_text(spark):
    long = prose(1, 4_000)
    rows = [*ODD, (1, long), (2, long.replace(" ", "\n")), (3, long + "!"), (4, long[:-1]), (5, "a b"), (6, "ab"), (7, "a  b"), (8, "ba")]
    got = group_copies(table(spark, rows)).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0))
    keep = {i: (min(g)[2], len(g)) for g in groups.values() for _, missing, i in g if not missing}
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got if r.doc_id is not None} == keep


def without_repeats(rows, least):
    """Delete every run of ``least`` words or more that also starts at an earlier line, as far as both places agree."""
    lines = {i: text.split("\n") for i, text in rows}
    full = {i: [at for at, line in enumerate(all_) if line.split()] for i, all_ in lines.items()}
    starts = [(i, n) for i in sorted(full) for n in range(len(full[i]))]
    dropped = defaultdict(set)
    for later, (i, n) in enumerate(starts):
        for j, m in starts[:later]:
            same = 0
            while n + same < len(full[i]) and m + same < len(full[j]) and lines[i][full[i][n + same]] == lines[j][full[j][m + same]]:
                same += 1
            if sum(len(lines[i][at].split()) for at in full[i][n:n + same]) >= least:
                dropped[i].update(range(full[i][n], full[i][n + same - 1] + 1))
    return {i: "\n".join(line for at, line in enumerate(all_) if at not in dropped[i]) for i, all_ in lines.items()}


def test_repeated_line_runs_match_a_scan(spark):
    rng = random.Random(5)
    pool = [prose(i, rng.choice([1, 2, 5, 12, 25])) for i in range(9)] + [""]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 14)))) for i in range(60)]
    rows += [(100 + i, "\n".join(pool[:9])) for i in range(3)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, rows), min_words=20).collect()}
    assert got == without_repeats(rows, 20)


def test_repeated_runs_go_up_to_their_last_line(spark):
    text = "\n".join(prose(seed, words) for seed, words in enumerate((10, 22, 93, 2)))
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(table(spark, [(1, text), (2, text), (3, text + "\nnew")])).collect()}
    assert got == {1: (text, 0), 2: ("", 4), 3: ("new", 4)}


def test_repeated_lines_leave_odd_rows(spark):
    got = drop_repeated_lines(table(spark, ODD)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted((i or 0, t or "") for i, t in ODD)


def test_mix_reaches_targets(spark):
    rows = [(i, prose(i, 20 + i % 30), "en", f"s{i % 7}" if i % 11 else None) for i in range(900)] + [(*r, "en", "s1") for r in ODD]
    mixed = mix_sources(table(spark, rows), (5, 2, 1)).cache()
    assert mixed.count() == len(rows)
    per = mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"),
                                      F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    total, weights = sum(r["size"] for r in per), {}
    for i, r in enumerate(sorted(per, key=lambda r: (r["source"] is None, r["source"] or ""))):
        weights[r["source"]] = (5, 2, 1)[i % 3]
    open_, left, want = set(weights), float(total), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {r["source"]: 3 * r["size"] for r in per if r["source"] in open_ and level * weights[r["source"]] > 3 * r["size"]}
        want |= full or {s: level * weights[s] for s in open_}
        open_, left = (open_ - set(full), left - sum(full.values())) if full else (set(), 0)
    for r in per:
        assert math.isclose(r["target"], want[r["source"]], rel_tol=1e-9)
        assert abs(r["taken"] - r["target"]) <= 50
    assert mixed.agg(F.max("copies")).first()[0] <= 3


@pytest.mark.parametrize("shards", [1, 24])
def test_shards_are_even_and_gapless(spark, shards):
    rows = [(i, prose(i, 3)) for i in range(500)] + ODD
    places = [assign_shards(table(spark, rows).repartition(n), shards, key=7).collect() for n in (2, 5)]
    slots = defaultdict(list)
    for r in places[0]:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert len({tuple(sorted((r.doc_id or -1, r.text or "", r.shard, r.slot) for r in p)) for p in places}) == 1


def test_top_k_matches_all_scores(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) for _ in range(12)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [float("nan")] * 12), (303, [None] * 12), (304, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i not in (301, 302, 303)}
    for q in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert got[q] == [(i, -s) for s, i in scores[:5]]


def test_top_k_counts_repeated_rows_once(spark):
    rng = random.Random(9)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(40)]
    repeated = [*rows, rows[0], rows[0], *rows[10:30], (5, rows[6][1]), (20, rows[21][1])]  # the last two give an id a second vector
    vectors = spark.createDataFrame(repeated, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in top_k(vectors, vectors.where("vec_id in (0, 5, 20)"), 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in (0, 5, 20):
        best = defaultdict(lambda: -math.inf)
        for a, b in ((a, b) for i, a in repeated if i == q for b in repeated if b[0] != q):
            best[b[0]] = max(best[b[0]], sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b[1])))
        assert got[q] == sorted(best.items(), key=lambda pair: (-pair[1], pair[0]))[:10]


def test_tokens_round_trip_and_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_vocabulary())
    rows = [*ODD, (1, "it's  DON'T \x1c\x85 ñ 日本語 ²½\n\n 👩‍👩‍👧 <|endoftext|> end "), (2, prose(1, 300)), (3, "!!! ... a\tb  ")]
    decoded = decode_documents(encode_documents(table(spark, rows), decoded="same")).collect()
    for r in decoded:
        assert r.same == r.decoded
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_edited_counts_equal_a_new_count(spark):
    rng = random.Random(2)
    texts = [prose(i, 400) + "\n\nwrite to someone@example.com, or a.b@example.org  now" * (i % 3) for i in range(20)]  # made-up addresses
    rows = [*ODD, *((i, t) for i, t in enumerate(texts))]
    edits = {}
    for i, text in enumerate(texts):
        cuts = sorted(rng.sample(range(len(text)), 8))
        edits[i] = [(a, b, rng.choice(["", " ", "x", " new words "])) for a, b in zip(cuts[::2], cuts[1::2])]
    changed = spark.createDataFrame([(i, e) for i, e in edits.items()], "doc_id long, edits array<struct<start:int,end:int,replacement:string>>")
    counted = count_tokens(table(spark, rows).join(changed, "doc_id", "left"), "edits").collect()
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_vocabulary())
    for r in counted:
        text = r.text or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        for start, end, new in reversed(edits.get(r.doc_id, [])):
            text = text[:start] + new + text[end:]
        assert r.n_tokens_edited == len(library.encode(text, add_special_tokens=False).ids)
    masked = table(spark, rows).select("text", masking_edits("text").alias("edits")).where("edits is not null").collect()
    assert masked and all(r.text[e.start:e.end] in ("someone@example.com", "a.b@example.org") for r in masked for e in r.edits)


def test_toxicity_weighs_whole_clauses(spark):
    texts = ["You are an idiot.", "The idiot left.", "He is not an idiot.", "They said the idiot left.", "I will hurt you.", "It can hurt.", "A fine day."]
    scores = {r.text: r.toxicity for r in score_toxicity(table(spark, [*ODD, *enumerate(texts)]), {}).collect()}
    aimed, plain, negated, reported, threat, harmless, clean = (scores[t] for t in texts)
    assert aimed > plain >= 0.7 > reported > negated > 0 and threat >= 0.7
    assert harmless == clean == scores[None] == scores[""] == 0


def test_insults_are_learned_from_labels(spark, sf001):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(documents, learn_insults(documents, labels.where(~held_out))).join(labels.where(held_out), "doc_id")
    right = scored.agg(F.avg(((F.col("toxicity") >= 0.7) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.93
    assert learn_insults(documents, labels.limit(0)) == {}


def test_languages_on_held_out_texts(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.xxhash64("doc_id") % 4 == 0
    models = learn_languages(documents.where(~held_out))
    judged = identify_languages(documents.where(held_out), models)
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.text: r.lang_pred for r in identify_languages(table(spark, [*ODD, (1, "12 %"), (2, "😀 🎉🎉"), (3, "one 😀"), (4, "one 12")]), models).collect()}
    assert odd[None] == odd[""] == odd["12 %"] == odd["😀 🎉🎉"] == "und" != odd["one"] and odd["one 😀"] == odd["one 12"]


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, [(1, "a")]).where("doc_id = 2")
    for result in (link_near_copies(empty), group_copies(empty), drop_repeated_lines(empty), mix_sources(empty, (1,)), assign_shards(empty, 3),
                   encode_documents(empty), count_tokens(empty), score_toxicity(empty, {}), identify_languages(empty, learn_languages(empty))):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k(vectors, vectors).count() == 0
