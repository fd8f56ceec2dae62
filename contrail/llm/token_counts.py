"""Token counts that follow edits without encoding a document again.

A document is cut into segments at places that no token crosses.  A binary tree
holds the characters and tokens of its segments and their sums.  An edit is
found by descending the tree; only the segments that it touches are encoded
again, with a neighbour wherever the cut beside them no longer holds, and the
sums above them are updated.

The segments' sizes can be kept beside the text.  The next edits then start from
them, and nothing but what these touch is ever encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.bpe import PIECE, SPACE, Codec, share_vocabulary, worker_codec

#: Words in a segment.
SEGMENT_WORDS = 64
SEGMENT = re.compile(rf"(?:{PIECE.pattern}){{1,{SEGMENT_WORDS}}}+")
#: Bytes of a word up to which looking through all its pairs is faster than queueing them.
SHORT_WORD = 48
#: E-mail addresses, the personal data that is commonly masked before training.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
BLANK = frozenset(SPACE.replace("\t-\r", "\t\n\v\f\r").replace(" - ", "".join(map(chr, range(0x2000, 0x200B)))))


class ShortWordCodec(Codec):
    """Gives the same tokens as its parent, short words in half the time."""

    def merge(self, word: str) -> tuple[int, ...]:
        symbols = [self.vocabulary.byte_ids[b] for b in word.encode()]
        if len(symbols) > SHORT_WORD:
            return super().merge(word)
        rank_of, merged = self.vocabulary.ranks.get, self.vocabulary.merged
        never = len(merged)
        ranks = [rank_of(left << 20 | right, never) for left, right in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            symbols[i] = new = merged[best]
            del symbols[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(new << 20 | symbols[i + 1], never)
            if i:
                ranks[i - 1] = rank_of(symbols[i - 1] << 20 | new, never)
        return tuple(symbols)


class CountTree:
    """Segments of one text and the sums of their characters and tokens."""

    def __init__(self, text: str, codec: Codec, kept: Sequence[dict] | None = None):
        """``kept`` has the ``characters`` and ``tokens`` of each segment of this text, as ``sizes`` gave them."""
        self.codec = codec
        if kept is not None and sum(segment["characters"] for segment in kept) == len(text):
            ends = list(accumulate(segment["characters"] for segment in kept))
            self.segments = [text[start:end] for start, end in zip([0, *ends], ends)] or [""]
            counts = [segment["tokens"] for segment in kept] or [0]
        else:
            self.segments = SEGMENT.findall(text) or [""]
            counts = [len(codec.encode(segment)) for segment in self.segments]
        self.leaves = 1 << (len(self.segments) - 1).bit_length()
        self.characters, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        self.characters[self.leaves:self.leaves + len(counts)] = map(len, self.segments)
        self.tokens[self.leaves:self.leaves + len(counts)] = counts
        for node in range(self.leaves - 1, 0, -1):
            self.add_up(node)
        self.encoded = 0

    def sizes(self) -> list[tuple[int, int]]:
        """Characters and tokens of the segments that hold any."""
        leaves = range(self.leaves, self.leaves + len(self.segments))
        return [(self.characters[leaf], self.tokens[leaf]) for leaf in leaves if self.characters[leaf]]

    def add_up(self, node: int) -> None:
        for sums in (self.characters, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def locate(self, position: int) -> tuple[int, int]:
        """The segment that holds the character at ``position``, and the place in it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if position >= self.characters[node] and self.characters[node + 1]:
                position -= self.characters[node]
                node += 1
        return node - self.leaves, position

    def replace(self, segment: int, text: str, tokens: int) -> None:
        self.segments[segment] = text
        node = self.leaves + segment
        self.characters[node], self.tokens[node] = len(text), tokens
        while node := node // 2:
            self.add_up(node)

    def holds(self, left: str, right: str) -> bool:
        """Whether two texts can be encoded apart: a word ends and white space begins."""
        return not left or not right or (left[-1] not in BLANK and right[0] in BLANK)

    def neighbour(self, segment: int, step: int) -> int | None:
        segment += step
        while 0 <= segment < len(self.segments):
            if self.segments[segment]:
                return segment
            segment += step
        return None

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end`` and count what that touches again."""
        first, at = self.locate(start)
        last, upto = self.locate(max(end - 1, start))
        region = self.segments[first][:at] + replacement
        region += self.segments[last][upto + (end > start):]
        touched = set(range(first, last + 1))
        while (before := self.neighbour(min(touched), -1)) is not None and not (region and self.holds(self.segments[before], region)):
            region = self.segments[before] + region
            touched.update(range(before, min(touched)))
        while (after := self.neighbour(max(touched), 1)) is not None and not (region and self.holds(region, self.segments[after])):
            region += self.segments[after]
            touched.update(range(max(touched) + 1, after + 1))
        for segment in touched - {first}:
            if self.segments[segment]:
                self.replace(segment, "", 0)
        self.replace(first, region, len(self.codec.encode(region)))
        self.encoded += len(region)


COUNTS = ("n_tokens", "n_tokens_edited", "encoded_again")
KEPT = ("edited_text", "segments")
SEGMENTS = "array<struct<characters:int,tokens:int>>"


def count_tokens(documents: DataFrame, edits_column: str | None = None, vocabulary: str | None = None, text_column: str = "text",
                 segments_column: str | None = None, keep: bool = False) -> DataFrame:
    """Add ``n_tokens``, and after the edits ``n_tokens_edited`` and ``encoded_again`` (characters).

    ``edits_column`` holds an array of (start, end, replacement) in characters
    of the original text; they are applied from the last to the first.  An edit
    that begins inside an earlier one in the text is left out.  Null and empty
    texts have no tokens.

    ``keep`` adds ``edited_text`` and its ``segments``.  Give them as text and
    ``segments_column`` next time: what the next edits don't touch is then not
    encoded at all.  Segments that don't fit their text are made anew.  Columns
    with the new names are replaced.
    """
    definition = share_vocabulary(documents, vocabulary)
    names = [*COUNTS, *KEPT * keep]
    schema = "n_tokens long, n_tokens_edited long, encoded_again long" + f", edited_text string, segments {SEGMENTS}" * keep

    @F.pandas_udf(schema)
    def count(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        codec = worker_codec(definition, ShortWordCodec)
        for texts, edits, segments in batches:
            yield pd.DataFrame([recount(*row, codec, keep) for row in zip(texts, edits, segments)], columns=names)

    edits = F.col(edits_column) if edits_column else F.lit(None).cast("array<struct<start:int,end:int,replacement:string>>")
    segments = F.col(segments_column) if segments_column else F.lit(None).cast(SEGMENTS)
    return documents.withColumn("_counts", count(F.col(text_column), edits, segments)).drop(*names).select("*", "_counts.*").drop("_counts")


def recount(text: str | None, edits: Sequence[dict] | None, segments: Sequence[dict] | None, codec: Codec, keep: bool = False) -> tuple:
    tree = CountTree(text or "", codec, segments)
    tokens, apart, end = tree.tokens[1], [], 0
    for edit in sorted(edits if edits is not None else (), key=lambda e: (e["start"], e["end"])):
        if edit["start"] >= end:
            apart.append(edit)
            end = edit["end"]
    for edit in reversed(apart):
        tree.edit(edit["start"], edit["end"], edit["replacement"] or "")
    counts = tokens, tree.tokens[1], tree.encoded
    return (*counts, "".join(tree.segments), [dict(characters=c, tokens=t) for c, t in tree.sizes()]) if keep else counts


def masking_edits(text_column: str, pattern: str = EMAIL, mask: str = "<email>"):
    """Edits that replace every match of ``pattern`` by ``mask``, as a column."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    gaps, matches = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # A match starts after the gaps and matches before it.
    walked = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,replacement:string>>").alias("edits")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(x["match"].isNull(), done["edits"]).otherwise(F.concat(done["edits"], F.array(F.struct(
                (done["at"] + F.length(x["gap"])).alias("start"),
                (done["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"), F.lit(mask).alias("replacement"))))).alias("edits")))
    return F.when(F.size(matches) > 0, walked["edits"])
