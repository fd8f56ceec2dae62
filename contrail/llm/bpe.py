"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

A text is cut where a word ends and white space begins, since no token crosses
there.  A piece is split by the tokenizer's pattern and each part is merged
with a priority queue of merge ranks over a doubly linked list of symbols.
Pieces repeat, so each worker keeps the ids of recent ones.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from contrail.llm.tables import find_package

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Words whose ids a worker keeps, at about 200 bytes each.
KEPT_WORDS = 1_200_000
SPACE = "\t-\r \x85\xa0  -     　"
#: White space with the run of other characters after it: ends where no token goes on.
PIECE = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: White space beside other white space, or at an end, where a single space doesn't start a word.
SPACES = re.compile(rf"[{SPACE}][{SPACE}]|[{SPACE}]\Z")
#: The split pattern of the byte-level vocabularies.
PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary strings.

    Printable Latin-1 characters stand for themselves; the others get the code
    points from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks and token bytes.  Small, so it travels to the workers whole."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters = byte_letters()
        ids = parsed["model"]["vocab"]
        special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.special = special
        self.strings = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in special}
        self.strings |= {i: token.encode() for token, i in special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in parsed["model"]["merges"]]
        self.ranks = {ids[left] << 20 | ids[right]: rank for rank, (left, right) in enumerate(merges)}
        self.merged = [ids[left + right] for left, right in merges]


class Words(dict):
    """Ids of the pieces seen lately, each without the space before it.

    When half of the words that may be kept are new, they become the earlier
    ones, and earlier words that were not met again meanwhile are forgotten.
    """

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec = codec
        self.earlier: dict[str, tuple[int, ...]] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.codec.kept // 2:
            self.earlier = dict(self)
            self.clear()
        if (known := self.earlier.get(word)) is not None:
            self[word] = known
            return known
        first, *others = PATTERN.findall(" " + word)
        ids = self.codec.merge(first) if not others else (
            *(self[first[1:]] if len(first) > 1 and first[0] == " " else self.codec.merge(first)),
            *(i for part in others for i in self.codec.part(part)))
        if len(word) <= 64:
            self[word] = ids
        return ids


class Codec:
    """Encodes and decodes texts; keeps the ids of at most ``kept`` words (about 200 bytes each)."""

    def __init__(self, vocabulary: Vocabulary, kept: int = KEPT_WORDS):
        self.vocabulary, self.kept = vocabulary, kept
        self.words = Words(self)
        self.part = lru_cache(100_000)(self.merge)
        self.special = re.compile(f"({'|'.join(map(re.escape, vocabulary.special)) or '(?!)'})")

    def merge(self, word: str) -> tuple[int, ...]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until none is left."""
        rank_of, merged = self.vocabulary.ranks.get, self.vocabulary.merged
        symbols = [self.vocabulary.byte_ids[b] for b in word.encode()]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # One number per candidate orders the queue by rank, then by position.
        queue = [
            found << 40 | i for i, (left, right) in enumerate(zip(symbols, symbols[1:]))
            if (found := rank_of(left << 20 | right)) is not None]
        heapify(queue)
        while queue:
            best = heappop(queue)
            rank, i = best >> 40, best & 0xFFFFFFFFFF
            j = after[i]
            if symbols[i] < 0 or j >= n or rank_of(symbols[i] << 20 | symbols[j]) != rank:
                continue  # stale: one of the two has been merged since
            symbols[i] = new = merged[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (found := rank_of(new << 20 | symbols[k])) is not None:
                    heappush(queue, found << 40 | i)
            if (h := before[i]) >= 0 and (found := rank_of(symbols[h] << 20 | new)) is not None:
                heappush(queue, found << 40 | h)
        return tuple(s for s in symbols if s >= 0)

    def ordinary(self, text: str) -> Iterator[tuple[int, ...]]:
        """Ids of the pieces of a text without special tokens."""
        if SPACES.search(text):
            for piece in PIECE.findall(text):
                if piece[0] == " ":
                    yield self.words[piece[1:]]
                else:
                    yield from map(self.part, PATTERN.findall(piece))
        else:
            first, *others = text.split(" ")
            yield from map(self.part, PATTERN.findall(first))
            yield from map(self.words.__getitem__, others)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; a special token's string in it is that token."""
        ids: list[int] = []
        for i, part in enumerate(self.special.split(text or "")):
            if i % 2:
                ids.append(self.vocabulary.special[part])
            else:
                ids.extend(chain.from_iterable(self.ordinary(part)))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.vocabulary.strings.__getitem__, ids)).decode("utf-8", "replace")


def worker_codec(definition: Broadcast, kind: type[Codec] = Codec, kept: int = KEPT_WORDS) -> Codec:
    """The codec of a Python worker, which keeps its words from task to task.

    It belongs to the broadcast vocabulary.  A worker drops that when it turns to
    other work, which then has the memory of the words.
    """
    codec = getattr(definition, "codec", None)
    if type(codec) is not kind or codec.kept != kept:
        codec = definition.codec = kind(Vocabulary(definition.value), kept)
    return codec


def share_vocabulary(documents: DataFrame, path: str | None) -> Broadcast:
    """Read the file where the job is started and send its text to the workers."""
    find_package(documents.sparkSession)
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return broadcast_definition(documents.sparkSession.sparkContext, file.read())


@lru_cache(1)
def broadcast_definition(context: SparkContext, definition: str) -> Broadcast:
    """One broadcast for all jobs in a row, so that workers keep their words from job to job."""
    return context.broadcast(definition)


def encode_documents(documents: DataFrame, vocabulary: str | None = None, text_column: str = "text",
                     output: str = "token_ids", decoded: str | None = None, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Add ``output``, the token ids of every whole text; null and empty texts have none.

    ``decoded`` names a column for the text that the ids stand for, made in the
    same pass to check the round trip.  Columns with these names are replaced.
    With fewer ``kept_words``, workers need less memory and more time.
    """
    definition = share_vocabulary(documents, vocabulary)
    kept = [c for c in documents.columns if c not in (output, decoded)]
    added = [T.StructField(output, T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.StringType())] if decoded else [])]
    schema = T.StructType([documents.schema[c] for c in kept] + added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(definition, kept=kept_words)
        for batch in batches:
            for rows in blocks(batch, text_column):
                texts = rows.column(text_column).to_pylist()
                ids = [np.array(codec.encode(text), np.int32) for text in texts]
                columns = [*(rows.column(c) for c in kept), pa.array(ids, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array([codec.decode(i.tolist()) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary: str | None = None, ids_column: str = "token_ids",
                     output: str = "decoded") -> DataFrame:
    """Add ``output``, the text that the token ids stand for; null ids give an empty text."""
    definition = share_vocabulary(encoded, vocabulary)
    kept = [c for c in encoded.columns if c != output]
    schema = T.StructType([encoded.schema[c] for c in kept] + [T.StructField(output, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(definition)
        for batch in batches:
            for rows in blocks(batch, ids_column):
                texts = [codec.decode(ids.values.to_numpy().tolist() if ids.is_valid else ()) for ids in rows.column(ids_column)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, output])

    return encoded.mapInArrow(decode, schema)


def blocks(batch: pa.RecordBatch, column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the values of ``column`` in each part stay near ``most_bytes``."""
    rows = max(1, int(batch.num_rows * most_bytes / max(batch.column(column).nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
