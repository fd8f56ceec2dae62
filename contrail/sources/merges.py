"""Tables that grow by merges: each merge writes only its own rows.

A merge is a folder of rows and a marker that commits it.  Readers take all
committed rows and keep the newest version of each key.  Compaction writes what
they would get as a new base and names the merges that it covers, so merges that
end while it runs are still read.  Nothing is overwritten: readers keep what they
opened, and a merge or compaction that stops halfway leaves no marker.

A merge has a name.  A retry under the same name counts once: its folder gets a
name of its own, and two commits of the same rows give what one does.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.versions import file_system, new_version


class MergedTable:
    """One row per ``key``: the one with the greatest ``version``, then the greatest other columns, null lowest.

    Rows are compared column by column.  ``lookup`` names a key column that gets
    Bloom filters, so that a search for a few of its values skips most row groups
    even where they are random and every row group spans their whole range.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], version: Sequence[str],
                 lookup: str | None = None, compact_after: int = 8):
        self.spark, self.path, self.schema = spark, path, schema
        self.key, self.version, self.compact_after = list(key), list(version), compact_after
        self.lookup = lookup

    def newest(self, rows: DataFrame) -> DataFrame:
        """One partially aggregated shuffle on the key."""
        rest = [name for name in self.schema.names if name not in (*self.key, *self.version)]
        kept = rows.groupBy(*self.key).agg(F.max(F.struct(*self.version, *rest)).alias("_newest"))
        return kept.select(*(F.col(name) if name in self.key else F.col(f"_newest.{name}").alias(name) for name in self.schema.names))

    def _markers(self, kind: str) -> list[str]:
        pattern, files = file_system(self.spark, f"{self.path}/*.{kind}")
        return sorted(status.getPath().getName().removesuffix(f".{kind}") for status in files.globStatus(pattern) or ())

    def _commit(self, name: str, kind: str, text: str = "") -> None:
        """The marker appears whole: it is written under another name first."""
        draft, files = file_system(self.spark, f"{self.path}/{name}.draft-{uuid.uuid4().hex[:8]}")
        stream = files.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        files.rename(draft, file_system(self.spark, f"{self.path}/{name}.{kind}")[0])

    def _write(self, rows: DataFrame, name: str) -> None:
        writer = self.newest(rows).sortWithinPartitions(*self.key).write
        if self.lookup:
            writer = writer.options(**{f"parquet.bloom.filter.enabled#{self.lookup}": "true", "parquet.bloom.filter.adaptive.enabled": "true"})
        writer.parquet(f"{self.path}/{name}")

    def live(self) -> tuple[str | None, list[str]]:
        """The current base, and the merges that it doesn't cover."""
        bases = self._markers("base")
        covered: set[str] = set()
        if bases:
            marker, files = file_system(self.spark, f"{self.path}/{bases[-1]}.base")
            stream = files.open(marker)
            covered = set(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n"))
            stream.close()
        return bases[-1] if bases else None, [name for name in self._markers("merge") if name not in covered]

    def merge(self, rows: DataFrame, name: str) -> None:
        """Add ``rows`` under ``name``, unless a merge of that name is held already."""
        if any(held.startswith(f"{name}@") for held in self._markers("merge")):
            return
        folder = f"{name}@{uuid.uuid4().hex[:8]}"
        self._write(rows.select(*self.schema.names), folder)
        self._commit(folder, "merge")
        if len(self.live()[1]) > self.compact_after:
            self.compact()

    def versions(self, *conditions: Column) -> DataFrame:
        """All held rows that meet the conditions, older versions among them; conditions reach the scan."""
        base, merges = self.live()
        names = [*([base] if base else []), *merges]
        if not names:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{name}" for name in names))
        return reduce(DataFrame.where, conditions, rows)

    def read(self, *keys: Column) -> DataFrame:
        """The newest row of each key; ``keys`` are conditions on key columns."""
        return self.newest(self.versions(*keys))

    def compact(self) -> None:
        """Write the current rows as a new base.  Changes no result."""
        held, (base, merges) = self._markers("merge"), self.live()
        if not merges:
            return
        # Merges that ended since `held` was listed are in `merges` too, or stay uncovered.
        covered = {*held, *merges}
        name = new_version(self.path).rsplit("/", 1)[1]
        names = [*([base] if base else []), *merges]
        self._write(self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{n}" for n in names)), name)
        self._commit(name, "base", "\n".join(sorted(covered)))
