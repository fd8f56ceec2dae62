"""Sharding by a keyed permutation of global row numbers.

Rows are numbered by the data alone, and a Feistel network permutes the
numbers.  A row's place in the shuffle gives its shard and slot by division, so
any task can compute where a row lies, and the same key gives the same shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import Scratch, running_total

BUCKETS = 4_096
ROUNDS = 4
#: Longest walk back into the range.  More steps than this have odds below 2^-300.
WALK = 64


def feistel(number: Column, rows: int, key: int) -> Column:
    """Permute ``number`` within [0, left * right), the smallest such grid that holds ``rows``."""
    left_size = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    right_size = max(1, -(-rows // left_size))
    left, right = F.floor(number / right_size), number % right_size
    # Halves differ in size, so each round adds a hash of one half to the other, modulo its size.
    for r in range(0, ROUNDS, 2):
        left = (left + F.pmod(F.xxhash64(right, F.lit(key), F.lit(r)), F.lit(left_size))) % left_size
        right = (right + F.pmod(F.xxhash64(left, F.lit(key), F.lit(r + 1)), F.lit(right_size))) % right_size
    return left * right_size + right


def permute(number: Column, rows: int, key: int) -> Column:
    """A permutation of [0, rows): numbers that fall outside walk on until they are inside."""
    once = F.transform(F.array(number), lambda n: feistel(n, rows, key))[0]
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), once,
                         lambda at, _: F.when(at < rows, at).otherwise(feistel(at, rows, key)))
    return F.when(once < rows, once).otherwise(walked)


def assign_shards(rows: DataFrame, shards: int, key: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0) to every row.

    Shards differ by one row at most.  Rows are numbered by a hash bucket of
    their id, then id, then a hash of all columns; equal rows take either place.
    Null ids are ids like others.  Columns named shard and slot are replaced.
    The rows are shuffled once as they are given, so drop wide columns first and
    join them later if the shards aren't written from here.
    """
    scratch = Scratch(rows.sparkSession)
    rows = rows.drop("shard", "slot")
    hashable = [f.name for f in rows.schema if "map<" not in f.dataType.simpleString()]
    numbered = scratch.save(rows.withColumns({
        "_tie": F.xxhash64(*hashable), "_bucket": F.pmod(F.xxhash64(id_column), F.lit(BUCKETS))}))
    total = numbered.count()
    numbered = running_total(numbered, "_bucket", [id_column, "_tie"], F.lit(1), "_row")
    place = permute(F.col("_row"), total, key)
    return (
        numbered.withColumn("_place", place)
        .withColumns({"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards)})
        .drop("_tie", "_bucket", "_row", "_place")
    )
