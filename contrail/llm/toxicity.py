"""Toxicity by a weighted finite-state pattern grammar over clauses.

A lexicon turns words into symbols (insult, threat, target, negation, report).
Five small transducers read the symbols of a clause and weigh what they see:
an insult counts more beside a person it is aimed at, and less when it is
negated or only reported.  A document's score rises with the sum over its
clauses.  Insults differ by language and domain, so their stems are learned
from labelled documents and join a short built-in list.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import Scratch, find_package

INSULTS = "idiot idiots moron morons scum loser losers trash worthless pathetic disgusting stupid imbecile bastard".split()
THREATS = "kill hurt destroy beat stab shoot burn strangle".split()
#: Words that give a clause its sense, in English, German, French and Spanish.
MODALS = "will shall gonna should must ll werde wird werden soll muss vais va vont dois doit voy vas van debe".split()
TARGETS = (
    "you your youre he she they them him her his their people "
    "du dich dir dein deine ihr euch euer "
    "tu toi te ton vous votre "
    "tú ti tus usted ustedes vosotros"
).split()
NEGATIONS = (
    "not never no isnt arent wasnt dont doesnt didnt neither nor without "
    "nicht kein keine keinen nie niemals weder "
    "pas jamais aucun aucune ni "
    "nunca jamás ningún ninguna tampoco"
).split()
REPORTS = (
    "said says wrote called claimed quoted reported according allegedly "
    "sagte sagt schrieb nannte behauptete angeblich laut "
    "dit disait écrit appelé prétendu selon "
    "dijo dice escribió llamó afirmó según"
).split()

#: Prefix lengths tried as stems, beside whole words.
STEM_LENGTHS = (4, 5, 6)
LETTERS = r"[^\W\d_]+"
CLAUSE_END = re.compile(r"[.!?;\n]")


def learn_insults(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "toxic", sample_rows: int = 6_000, max_stems: int = 5_000) -> dict[str, float]:
    """Stems that occur almost only in toxic documents, with their weight (0.95 to 1).

    Fits on at most ``sample_rows`` labelled documents, picked by a hash of
    their id.  A stem is counted once per preceding word, so a passage that
    was copied into many toxic documents does not make its words toxic.  It
    must stand out from chance given how many stems were tried.  Should more than
    ``max_stems`` do so, those with the strongest evidence are taken.
    """
    sample = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_rows)
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pairs = (
        texts.join(F.broadcast(sample), "id")  # at most sample_rows rows
        .select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.transform("words", lambda word, i: F.struct(
            word.alias("word"), F.hash(F.get("words", i - 1)).alias("before")))).alias("pair"))
        .select("toxic", "pair.word", "pair.before")
    )
    stems = F.array_distinct(F.array("word", *(F.substring("word", 1, n) for n in STEM_LENGTHS)))
    contexts = (
        pairs.select("toxic", "before", F.explode(stems).alias("stem")).where(F.length("stem") >= min(STEM_LENGTHS))
        .distinct().groupBy("stem").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    )
    contexts = Scratch(documents.sparkSession).save(contexts)
    total = contexts.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).first()
    if not total[0] or not total[1]:
        return {}
    prior = total[1] / (total[1] + total[2])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    clean_part = F.when(share < 1, (1 - share) * F.log((1 - share) / max(1 - prior, 1e-9))).otherwise(0)
    evidence = (F.col("toxic") + F.col("clean")) * (share * F.log(share / prior) + clean_part)
    found = (
        contexts.where((F.col("toxic") > 0) & (share > 0.95) & (share > prior))
        .select("stem", share.alias("share"), evidence.alias("evidence"))
        .where(F.col("evidence") > math.log(total[0]) + 4)
        .orderBy(F.desc("evidence"), "stem").limit(max_stems).collect()
    )
    return {row.stem: float(row.share) for row in found}


class Within:
    """Transducer that multiplies a hit by ``factor`` up to ``reach`` words after a trigger."""

    def __init__(self, trigger: str, reach: int, factor: float, hits: tuple[str, ...] = ("insult", "threat"), otherwise: float = 1.0):
        self.trigger, self.reach, self.factor, self.hits, self.otherwise = trigger, reach, factor, hits, otherwise

    def step(self, state: int, symbol: str) -> tuple[int, float]:
        weight = (self.factor if state else self.otherwise) if symbol in self.hits else 1.0
        return (self.reach if symbol == self.trigger else max(state - 1, 0)), weight


GRAMMAR = (
    Within("target", 4, 1.5),
    Within("negation", 2, 0.25),
    Within("report", 12, 0.5),
    Within("modal", 3, 1.0, ("threat",), otherwise=0.0),  # "will hurt" is a threat, "hurt" alone is not
    Within("threat", 3, 1.5, ("insult",)),
)


class Scorer:
    """The lexicon composed with the grammar; reached product states are kept."""

    def __init__(self, learned: dict[str, float]):
        self.symbols = {word: (kind, 1.0) for kind, words in (
            ("insult", INSULTS), ("threat", THREATS), ("modal", MODALS), ("target", TARGETS),
            ("negation", NEGATIONS), ("report", REPORTS)) for word in words}
        self.stems = learned
        hits = sorted({*INSULTS, *THREATS, *learned}, key=len)
        self.hit = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(map(re.escape, hits))})")
        self.word = re.compile(LETTERS)
        self.composed: dict[tuple, tuple[tuple, float]] = {}

    def symbol(self, word: str) -> tuple[str, float]:
        found = self.symbols.get(word)
        if found is None:
            weight = max((self.stems.get(word[:n], 0.0) for n in (*STEM_LENGTHS, len(word))), default=0.0)
            found = ("insult", weight) if weight else ("other", 0.0)
        return found

    def clause(self, words: Iterator[str]) -> float:
        state, total = (0,) * len(GRAMMAR), 0.0
        for word in words:
            kind, weight = self.symbol(word)
            if (state, kind) not in self.composed:
                steps = [machine.step(s, kind) for machine, s in zip(GRAMMAR, state)]
                self.composed[state, kind] = tuple(s for s, _ in steps), math.prod(w for _, w in steps)
            state, factor = self.composed[state, kind]
            if kind in ("insult", "threat"):
                total += weight * factor
        return total

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        total, at = 0.0, 0
        while hit := self.hit.search(text, at):
            start = max(text.rfind(mark, at, hit.start()) for mark in ".!?;\n") + 1 or at
            end = CLAUSE_END.search(text, hit.end())
            end = end.start() if end else len(text)
            total += self.clause(match.group() for match in self.word.finditer(text, start, end))
            at = end
        return 1.0 - math.exp(-1.5 * total)


def score_toxicity(documents: DataFrame, learned: dict[str, float], text_column: str = "text",
                   output: str = "toxicity") -> DataFrame:
    """Add ``output``, from 0 (clean) to 1, for every whole text.

    One plain insult scores 0.75 or more, a negated one 0.32, a reported one
    0.53.  Null and empty texts score 0.  A column named ``output`` is replaced.
    """
    find_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(learned)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield texts.map(scorer.score, na_action=None).astype("float64")

    return documents.withColumn(output, toxicity(F.col(text_column)))
