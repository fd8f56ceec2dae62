"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  What speaks for either are measures of the line and of
the lines before and after it, and how often good and bad lines follow each
other.  The forward-backward algorithm gives each line's probability of being
good.  Their mean, weighted by length, is then calibrated to how often documents
with such a mean are labelled good.

Measures are taken for all lines of a block of texts at once, from the bytes of
the texts, and the chains of a block are worked through side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.bpe import blocks
from contrail.llm.tables import Scratch, find_package

#: A measure falls into the bin between two of these edges.
EDGES = np.array([0.001, 0.01, 0.03, 0.07, 0.15, 0.3, 0.5, 0.8])
BINS = len(EDGES) + 1
MEASURES = ("symbols", "marks", "capitals", "digits", "repeated words", "distinct words", "long words", "words", "repeats a line", "no end")
#: A line's own measures, then those of the lines before and after it.
SLOTS = 3 * len(MEASURES)

NEWLINE = 10
BYTES = np.arange(256)
BLANK = np.isin(BYTES, [32, *range(9, 14)])
MARK = np.isin(BYTES, list(b".,;:!?'\"()-"))
CAPITAL = (BYTES >= ord("A")) & (BYTES <= ord("Z"))
LETTER = CAPITAL | ((BYTES >= ord("a")) & (BYTES <= ord("z"))) | (BYTES >= 128)
DIGIT = (BYTES >= ord("0")) & (BYTES <= ord("9"))
SYMBOL = ~(BLANK | MARK | LETTER | DIGIT)
#: Random numbers for the hash of a word: one per byte value and one per place in the word.
RANDOM = np.random.default_rng(20_250_611)
OF_BYTE, OF_PLACE = RANDOM.integers(0, 2**63, 256, np.uint64), RANDOM.integers(0, 2**63, 256, np.uint64) | np.uint64(1)


def line_measures(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bins of each line's measures, the lines' lengths in bytes, and the number of lines of each text.

    Lines end at line feeds.  A null or empty text is one empty line.
    """
    joined = [(text or "").encode("utf-8", "replace") + b"\n" for text in texts.to_pylist()]
    data = np.frombuffer(b"".join(joined), np.uint8)
    ends = np.flatnonzero(data == NEWLINE)
    starts = np.append(0, ends[:-1] + 1)
    text_ends = np.cumsum([len(text) for text in joined])
    lines = np.diff(np.searchsorted(ends, text_ends), prepend=0)
    length = ends - starts

    def count(kind: np.ndarray) -> np.ndarray:
        return np.add.reduceat(kind[data], starts, dtype=np.int64) if len(data) else np.empty(0, np.int64)

    inside = ~BLANK[data]
    word_starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    word_ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    line_of_word = np.searchsorted(ends, word_starts)
    place = np.arange(len(data)) - np.repeat(np.append(0, word_starts), np.diff(np.concatenate([[0], word_starts, [len(data)]])))
    mixed = np.where(inside, OF_BYTE[data] * OF_PLACE[place & 255], np.uint64(0))
    words = np.add.reduceat(mixed, word_starts) if len(word_starts) else np.empty(0, np.uint64)
    line_count = len(ends)
    n_words = np.bincount(line_of_word, minlength=line_count)
    again = (words[1:] == words[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    repeated = np.bincount(line_of_word[1:][again], minlength=line_count)
    distinct_of = np.unique((words >> np.uint64(24)) ^ (line_of_word.astype(np.uint64) << np.uint64(40)), return_index=True)[1]
    distinct = np.bincount(line_of_word[distinct_of], minlength=line_count)
    long_words = np.bincount(line_of_word[word_ends - word_starts > 20], minlength=line_count)
    content = np.zeros(line_count, np.uint64)
    np.add.at(content, line_of_word, words * (np.arange(len(words), dtype=np.uint64) - np.searchsorted(line_of_word, line_of_word).astype(np.uint64) + np.uint64(1)))
    first = np.zeros(line_count, bool)
    first[np.cumsum(lines) - lines] = True
    same = ~first & (n_words > 0) & (content == np.append(np.uint64(0), content[:-1]))
    letters, full = np.maximum(count(LETTER), 1), np.maximum(length, 1)
    last = data[np.maximum(ends - 1, 0)]
    unfinished = (length > 0) & ~np.isin(last, list(b".!?:;\"'"))
    measures = np.stack([
        count(SYMBOL) / full, count(MARK) / full, count(CAPITAL) / letters, count(DIGIT) / full, repeated / np.maximum(n_words, 1),
        distinct / np.maximum(n_words, 1), long_words / np.maximum(n_words, 1), np.minimum(n_words / 100, 1), same, unfinished], axis=1)
    return np.searchsorted(EDGES, measures, side="right").astype(np.uint8), length, lines


def slots(bins: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Where the weights of each line lie: its own bins and its neighbours', 0 where there is none."""
    own = bins.astype(np.int64) + 1 + np.arange(len(MEASURES)) * (BINS + 1)
    width, end = len(MEASURES) * (BINS + 1), np.cumsum(lines)
    before, after = np.roll(own, 1, axis=0) + width, np.roll(own, -1, axis=0) + 2 * width
    none = np.arange(len(MEASURES)) * (BINS + 1)
    before[(end - lines)[lines > 0]] = none + width
    after[(end - 1)[lines > 0]] = none + 2 * width
    return np.hstack([own, before, after])


@dataclass
class LineModel:
    """``weights`` speak for a good line; ``steps[a, b]`` for state b after state a (0 bad, 1 good).

    ``slope`` and ``shift`` turn the log odds of a text's mean into those of its label.
    """

    weights: np.ndarray
    steps: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def chains(self, where: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of good lines, expected step counts, and each chain's log normaliser.

        The chains advance together, the longest first, so that those which
        still go on are always the first ones.
        """
        favour = self.weights[where].sum(axis=1)
        order = np.argsort(-lines, kind="stable")
        starts, lengths = (np.cumsum(lines) - lines)[order], lines[order]
        going = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")  # chains longer than t
        forward, backward = np.zeros((len(where), 2)), np.zeros((len(where), 2))
        emitted = np.stack([np.zeros(len(where)), favour], axis=1)
        for t, n in enumerate(going):
            at = starts[:n] + t
            forward[at] = emitted[at]
            if t:
                both = forward[at - 1][:, :, None] + self.steps
                forward[at] += np.logaddexp(both[:, 0], both[:, 1])
        for t in range(len(going) - 2, -1, -1):
            at = starts[:going[t + 1]] + t
            both = self.steps + (emitted[at + 1] + backward[at + 1])[:, None, :]
            backward[at] = np.logaddexp(both[:, :, 0], both[:, :, 1])
        ends = np.cumsum(lines) - 1
        total = np.logaddexp(forward[ends, 0], forward[ends, 1])
        per_line = np.repeat(total, lines)
        good = np.exp(np.minimum(forward[:, 1] + backward[:, 1] - per_line, 0))
        follows = np.setdiff1d(np.arange(len(where)), ends - lines + 1)
        pairs = forward[follows - 1][:, :, None] + self.steps + (emitted[follows] + backward[follows])[:, None, :]
        return good, np.exp(pairs - per_line[follows, None, None]).sum(axis=0), total

    def log_odds(self, bins: np.ndarray, length: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Each text's mean probability of a good line, weighted by length, as log odds."""
        good, _, _ = self.chains(slots(bins, lines), lines)
        weight, of_text = np.maximum(length, 1), np.repeat(np.arange(len(lines)), lines)
        mean = np.bincount(of_text, good * weight, len(lines)) / np.bincount(of_text, weight, len(lines))
        return np.log(mean + 1e-6) - np.log(1 - mean + 1e-6)

    def calibrate(self, odds: np.ndarray, is_good: np.ndarray, penalty: float = 1.0) -> None:
        """Fit slope and shift to the labels by logistic regression, in Newton steps."""
        inputs, fitted = np.stack([odds, np.ones(len(odds))], axis=1), np.array([1.0, 0.0])
        for _ in range(25):
            expected = 1 / (1 + np.exp(-inputs @ fitted))
            curve = (inputs.T * (expected * (1 - expected))) @ inputs + penalty * np.eye(2)
            fitted += np.linalg.solve(curve, inputs.T @ (is_good - expected) - penalty * (fitted - [1, 0]))
        if fitted[0] > 0:  # else the labels say nothing about lines
            self.slope, self.shift = map(float, fitted)

    def quality(self, texts: pa.StringArray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.log_odds(*line_measures(texts)) - self.shift))


def fit(bins: np.ndarray, lines: np.ndarray, is_good: np.ndarray, steps: int = 150, rate: float = 0.05, penalty: float = 1e-3) -> LineModel:
    """Raise the probability that all lines of a text are what its label says, by gradient steps."""
    where, count = slots(bins, lines), max(len(bins), 1)
    model = LineModel(np.zeros(SLOTS * (BINS + 1)), np.zeros((2, 2)))
    label = np.repeat(is_good, lines)
    seen = np.bincount(where[label].ravel(), minlength=len(model.weights))
    inner = (lines - 1).clip(0)
    kept = np.diag([inner[~is_good].sum(), inner[is_good].sum()])
    parameters = [model.weights, model.steps]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for turn in range(1, steps + 1):
        good, expected, _ = model.chains(where, lines)
        expected_seen = np.bincount(where.ravel(), np.repeat(good, where.shape[1]), len(model.weights))
        for parameter, gradient, (mean, square) in zip(parameters, (seen - expected_seen, kept - expected), moments):
            gradient = gradient / count - penalty * parameter
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            parameter += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample_rows: int = 4_000, longest: int = 1_000) -> LineModel:
    """Fit on at most ``sample_rows`` labelled documents, picked by a hash of their id.

    A label holds for all lines of its document.  Documents of more than
    ``longest`` lines are scored but not learned from, which bounds what the
    sample takes.  Null labels and ids are left out.  Without labels every text
    scores 0.5.
    """
    find_package(documents.sparkSession)
    sample = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("good"))
        .orderBy(F.xxhash64("id"), "id", "good").limit(sample_rows)
    )
    sample = Scratch(documents.sparkSession).save(sample)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    short = F.length(F.regexp_replace("text", "[^\n]+", "")) < longest
    labelled = texts.where(F.col("text").isNotNull()).join(F.broadcast(sample), "id").where(short)  # at most sample_rows rows

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                bins, length, lines = line_measures(rows.column("text"))
                packed = [pa.array([part.tobytes() for part in np.split(values, np.cumsum(lines)[:-1])], pa.binary()) for values in (bins, length)]
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("good"), *packed], names=["id", "good", "bins", "length"])

    binary = T.BinaryType()
    schema = T.StructType([labelled.schema["id"], T.StructField("good", T.BooleanType()), T.StructField("bins", binary), T.StructField("length", binary)])
    measured = labelled.select("id", "good", "text").mapInArrow(measure, schema).orderBy("id", "good", "bins").limit(sample_rows).toArrow()
    found = [np.frombuffer(part, np.uint8).reshape(-1, len(MEASURES)) for part in measured.column("bins").to_pylist()]
    if not found:
        return LineModel(np.zeros(SLOTS * (BINS + 1)), np.zeros((2, 2)))
    bins, lines, good = np.concatenate(found), np.array([len(part) for part in found]), np.array(measured.column("good").to_pylist())
    model = fit(bins, lines, good)
    length = np.frombuffer(b"".join(measured.column("length").to_pylist()), np.int64)
    model.calibrate(model.log_odds(bins, length, lines), good)
    return model


def score_quality(documents: DataFrame, model: LineModel, text_column: str = "text", output: str = "quality") -> DataFrame:
    """Add ``output``, from 0 (bad) to 1, for every whole text.

    Null and empty texts are judged as one empty line.  A column named ``output`` is replaced.
    """
    find_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c != output]
    schema = T.StructType([documents.schema[c] for c in kept] + [T.StructField(output, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, text_column):
                quality = pa.array(shared.value.quality(rows.column(text_column)), pa.float64())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), quality], names=schema.names)

    return documents.mapInArrow(score, schema)
