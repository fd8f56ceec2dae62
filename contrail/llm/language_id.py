"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over four characters.  The
models lie in sorted arrays of packed n-grams, one column per language, so one
binary search scores a character in all languages.  The language with the
lowest cross-entropy per character wins; a text that its own model finds much
odder than the texts it was trained on is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import Scratch, find_package

ORDER = 4
DISCOUNT = 0.75
SPACE = 32
#: A text is rejected when its cross-entropy is this many deviations above its language's mean.
REJECT_DEVIATIONS = 6.0
#: Characters that take two 16-bit code units, and halves of such pairs.
PAIRED = re.compile("[\ud800-\udfff\U00010000-\U0010ffff]")


@lru_cache(1)
def letters() -> np.ndarray:
    """Whether each 16-bit code unit is a letter; surrogate halves are, as ``ngrams`` leaves only those of letters."""
    return np.array([0xD800 <= c < 0xE000 or chr(c).isalpha() for c in range(2**16)])


def ngrams(text: str | None) -> np.ndarray:
    """The packed n-grams that end at each character; anything but letters is one space."""
    lower = PAIRED.sub(lambda found: found[0] if found[0].isalpha() else " ", (text or "").lower())
    codes = np.frombuffer(lower.encode("utf-16-le", "surrogatepass"), np.uint16)
    is_letter = letters()[codes]
    codes = np.where(is_letter, codes, SPACE)[is_letter | np.append(True, is_letter[:-1])[:len(codes)]]
    if not is_letter.any():
        return np.empty(0, np.uint64)
    padded = np.concatenate([np.full(ORDER - 1, SPACE), codes]).astype(np.uint64)
    packed = np.zeros(len(codes), np.uint64)
    for i in range(ORDER):
        packed = packed << np.uint64(16) | padded[i:len(codes) + i]
    return packed


def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each value in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return at, table[at] == values if len(table) else np.zeros(len(values), bool)


def suffix(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64(2 ** (16 * order) - 1)


class LanguageModels:
    """Kneser-Ney models of several languages from their counts of four-character n-grams."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.limits = np.full(len(self.languages), np.inf)
        by_order = {ORDER: counts}
        for order in range(ORDER - 1, 0, -1):  # below the top, a gram counts once per character before it
            by_order[order] = {name: np.unique(suffix(grams, order), return_counts=True) for name, (grams, _) in by_order[order + 1].items()}
        alphabet = len(np.unique(np.concatenate([grams for grams, _ in by_order[1].values()])))
        #: Per order: sorted n-grams and their log probability in each language.
        self.grams, self.logs = {}, {}
        #: Per order: sorted contexts and the log weight that each language leaves to the next lower order.
        self.contexts, self.rest = {}, {}
        self.unknown = -np.log(alphabet + 1)
        for order in range(1, ORDER + 1):
            grams = np.unique(np.concatenate([g for g, _ in by_order[order].values()]))
            contexts = np.unique(grams >> np.uint64(16))
            logs, rest = np.empty((len(grams), len(self.languages)), np.float32), np.zeros((len(contexts), len(self.languages)), np.float32)
            lower = np.exp(self.lookup(suffix(grams, order - 1), order - 1))
            for column, name in enumerate(self.languages):
                own, seen = by_order[order][name]
                context, group = np.unique(own >> np.uint64(16), return_inverse=True)
                total, kinds = np.bincount(group, seen), np.bincount(group)
                at, known = find(context, contexts)
                rest[known, column] = np.log(DISCOUNT * kinds / total)[at[known]]
                at, known = find(own, grams)
                share = np.zeros(len(grams))
                share[known] = ((seen - DISCOUNT) / total[group])[at[known]]
                left = np.exp(rest[find(contexts, grams >> np.uint64(16))[0], column])
                logs[:, column] = np.log(share + left * lower[:, column])
            self.grams[order], self.logs[order], self.contexts[order], self.rest[order] = grams, logs, contexts, rest

    def lookup(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Log probabilities of the last characters in every language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), self.unknown, np.float32)
        at, known = find(self.grams[order], grams)
        out = self.logs[order][at]
        if not known.all():
            missed = grams[~known]
            at, seen = find(self.contexts[order], missed >> np.uint64(16))
            out[~known] = self.lookup(suffix(missed, order - 1), order - 1) + np.where(seen[:, None], self.rest[order][at], 0)
        return out

    def identify(self, text: str | None) -> tuple[str, float, float, bool]:
        """Language, confidence (0 to 1), cross-entropy per character, and whether it is accepted."""
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return "und", 0.0, 0.0, False
        total = np.zeros(len(self.languages))
        for start in range(0, len(grams), 200_000):
            total -= self.lookup(grams[start:start + 200_000], ORDER).sum(axis=0, dtype=np.float64)
        entropy = total / len(grams)
        best = int(entropy.argmin())
        odds = np.exp((entropy[best] - entropy) * min(len(grams), 100))
        return self.languages[best], float(1 / odds.sum()), float(entropy[best]), bool(entropy[best] <= self.limits[best])


def learn_languages(documents: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
                    sample_rows: int = 1_500) -> LanguageModels:
    """Fit on about ``sample_rows`` whole documents per language, picked by a hash of their id.

    Rows without language are left out.  The n-grams are counted by Spark; what
    reaches the driver is bounded by the sample.
    """
    find_package(documents.sparkSession)
    nameless = F.when(F.col(id_column).isNull(), F.col(text_column))  # such rows are drawn by their text
    known = documents.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(language_column).alias("language"), F.col(text_column).alias("text"), F.pmod(F.xxhash64(id_column, nameless), F.lit(1_000_000)).alias("draw"))
    shares = known.groupBy("language").agg((F.lit(1e6 * sample_rows) / F.count("*")).alias("share"))
    sample = known.join(F.broadcast(shares), "language").where("draw < share").select("language", "text")  # one row per language
    sample = Scratch(documents.sparkSession).save(sample)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                grams, seen = np.unique(np.concatenate([ngrams(text) for text in texts]), return_counts=True)
                yield pd.DataFrame({"language": language, "gram": grams.view(np.int64), "seen": seen})

    counted = sample.mapInPandas(count, "language string, gram long, seen long").groupBy("language", "gram").agg(F.sum("seen").alias("seen")).toPandas()
    counts = {}
    for language, rows in counted.groupby("language"):
        grams = rows["gram"].to_numpy(np.int64).view(np.uint64)
        order = grams.argsort()
        counts[language] = grams[order], rows["seen"].to_numpy(np.float64)[order]
    if not counts:
        return NoLanguages()
    models = LanguageModels(counts)
    judged = identify_languages(sample, models, text_column="text").where("language = lang_pred")
    for row in judged.groupBy("language").agg(F.mean("cross_entropy").alias("mean"), F.stddev_pop("cross_entropy").alias("deviation")).collect():
        models.limits[models.languages.index(row["language"])] = row["mean"] + REJECT_DEVIATIONS * row["deviation"]
    return models


class NoLanguages(LanguageModels):
    """What is learned from no text at all: every text stays undetermined."""

    def __init__(self):
        self.languages = []


def identify_languages(documents: DataFrame, models: LanguageModels, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``accepted`` from each whole text.

    Null texts and texts without a letter are ``und`` with score 0.  Columns
    with these names are replaced.
    """
    find_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, cross_entropy double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.identify(text) for text in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score", "cross_entropy", "accepted"])

    names = ["lang_pred", "score", "cross_entropy", "accepted"]
    return documents.drop(*names).withColumn("_found", identify(F.col(text_column))).select("*", "_found.*").drop("_found")
