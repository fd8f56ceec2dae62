"""Sharding, toxicity and languages against plain Python, and the digests that the corpus jobs return."""

from __future__ import annotations

import hashlib
import math
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import jobs
from contrail.llm.bpe import default_vocabulary
from contrail.llm.language_id import identify_languages, learn_languages
from contrail.llm.sharding import permute
from contrail.llm.toxicity import INSULTS, MODALS, NEGATIONS, REPORTS, TARGETS, THREATS, score_toxicity


def place(number: int, rows: int, key: int) -> int:
    """The place of a row in the shuffle, hashed as Spark hashes a long and two ints."""
    left_size = math.isqrt(rows - 1) + 1
    right_size = -(-rows // left_size)

    def mixed(half, turn, size):
        seed = 42
        for value in (struct.pack("<q", half), struct.pack("<i", key), struct.pack("<i", turn)):
            seed = xxhash.xxh64_intdigest(value, seed)
        return (seed - (seed >> 63 << 64)) % size

    while True:
        left, right = divmod(number, right_size)
        for turn in (0, 2):
            left = (left + mixed(right, turn, left_size)) % left_size
            right = (right + mixed(left, turn + 1, right_size)) % right_size
        number = left * right_size + right
        if number < rows:
            return number


def test_permutation_equals_plain_python(spark):
    for rows in (1, 2, 3, 50, 997):
        got = [r[0] for r in spark.range(rows).select(permute(F.col("id"), rows, 7)).collect()]
        assert got == [place(i, rows, 7) for i in range(rows)] and sorted(got) == list(range(rows))


def toxicity(text: str) -> float:
    """Each hit in a clause, weighed by the last word of each kind before it."""
    total = 0.0
    for clause in re.split(r"[.!?;\n]", text.lower()):
        words = re.findall(r"[^\W\d_]+", clause)
        for i, word in enumerate(words):
            def within(kind, reach):
                return any(w in kind for w in words[max(i - reach, 0):i])
            if word in INSULTS or word in THREATS:
                factor = (1.5 if within(TARGETS, 4) else 1) * (0.25 if within(NEGATIONS, 2) else 1) * (0.5 if within(REPORTS, 12) else 1)
                factor *= (1.5 if within(THREATS, 3) else 1) if word in INSULTS else within(MODALS, 3)
                total += factor
    return 1 - math.exp(-1.5 * total)


def test_toxicity_equals_plain_scoring_of_clauses(spark):
    rng = random.Random(3)
    words = [*INSULTS[:4], *THREATS[:3], *MODALS[:3], *TARGETS[:3], *NEGATIONS[:3], *REPORTS[:3], *["table", "green", "walks"] * 6, ".", "!"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(30))) for _ in range(400)]
    for r in score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), {}).collect():
        assert math.isclose(r.toxicity, toxicity(r.text), abs_tol=1e-12)


def test_clauses_decide_in_every_language(spark):
    """An invented insult, plain, aimed at someone, denied and reported."""
    clauses = {"en": ("A grumpfel left.", "You grumpfel!", "He is no grumpfel, not grumpfel.", "They said the grumpfel left."),
               "de": ("Ein Grumpfel ging.", "Du Grumpfel!", "Er ist kein Grumpfel.", "Sie sagte, der Grumpfel ging."),
               "fr": ("Un grumpfel est parti.", "Toi grumpfel !", "Ce n'est pas grumpfel.", "Il a dit que le grumpfel est parti."),
               "es": ("Un grumpfel salió.", "¡Usted grumpfel!", "Nunca grumpfel.", "Dijo que el grumpfel salió.")}
    clauses["en"] = (*clauses["en"][:2], "He is not grumpfel.", clauses["en"][3])
    rows = [(f"{lang}{i}", text) for lang, texts in clauses.items() for i, text in enumerate(texts)]
    got = {r.id: r.toxicity for r in score_toxicity(spark.createDataFrame(rows, "id string, text string"), {"grumpf": 1.0}).collect()}
    for lang in clauses:
        plain, aimed, denied, reported = (got[f"{lang}{i}"] for i in range(4))
        assert aimed > plain >= 0.7 > reported > denied > 0


def kneser_ney(texts: list[str], alphabet: int):
    """The probability of a character after three others, from interpolated counts."""
    grams = {4: Counter(g for t in texts for g in zip(*(("   " + t)[i:] for i in range(4))))}
    for n in (3, 2, 1):
        grams[n] = Counter(g[1:] for g in grams[n + 1])
    followers = {n: defaultdict(list) for n in grams}
    for n, counts in grams.items():
        for gram, count in counts.items():
            followers[n][gram[:-1]].append(count)

    def probability(gram, n=4):
        if not n:
            return 1 / (alphabet + 1)
        seen, lower = followers[n].get(gram[:-1]), probability(gram[1:], n - 1)
        return (max(grams[n][gram] - 0.75, 0) + 0.75 * len(seen) * lower) / sum(seen) if seen else lower
    return probability


def test_cross_entropy_equals_plain_kneser_ney(spark):
    rng, sounds = random.Random(5), {"aa": "kataro mi", "bb": "shelun fo"}
    made = {lang: ["".join(rng.choice(letters) for _ in range(60)) for _ in range(12)] for lang, letters in sounds.items()}
    made = {lang: [" ".join(t.split()) for t in texts] for lang, texts in made.items()}
    rows = [(i, lang, t) for lang, texts in made.items() for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    alphabet = len(set("".join(t for texts in made.values() for t in texts)) | {" "})
    models = {lang: kneser_ney(texts, alphabet) for lang, texts in made.items()}
    new = ["katami", "shelun kataro", "fo fo fo q"]
    for r in identify_languages(spark.createDataFrame([(t,) for t in new], "text string"), learn_languages(documents)).collect():
        padded = "   " + r.text
        grams = list(zip(*(padded[i:] for i in range(4))))
        entropy = {lang: -sum(math.log(model(g)) for g in grams) / len(grams) for lang, model in models.items()}
        assert r.lang_pred == min(entropy, key=entropy.get) and math.isclose(r.cross_entropy, min(entropy.values()), rel_tol=1e-5)


def test_jobs_return_digests_of_whole_texts(spark, scratch):
    texts = {1: "Ä b\tc", 2: "äb c", 3: None, 4: "", 5: "Äb c", 6: "word " * 9_000, 7: "<|endoftext|> 日本 👩‍👩‍👧"}
    folder = f"{scratch}/digests"
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    library = Tokenizer.from_file(default_vocabulary())

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for r in jobs.encoded_documents(spark, folder).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))
    for r in jobs.exact_copies(spark, folder).collect():
        assert r.text_sha256 == sha(re.sub(r"[\x20\x09-\x0D]", "", texts[r.doc_id] or ""))
        assert r.keep_id == {5: 1, 4: 3}.get(r.doc_id, r.doc_id) and r.kept == (r.keep_id == r.doc_id)
    sharded = jobs.sharded_documents(spark, folder).collect()
    for r in sharded:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.slot) == (len(text) + 8, zlib.crc32(text), "rows", 0)
    assert len({r.shard for r in sharded}) == len(texts)
