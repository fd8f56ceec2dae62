"""The request topic as a partitioned log with offsets, as a Spark data source.

``spark.dataSource.register(TopicLog)`` makes the format ``topic_log`` available
to batch and streaming reads and writes.  The log is a folder on storage that all
executors share.  Tasks write files of messages; a commit then gives each file
its range of offsets, so that appending needs no numbering of rows, and names
where every partition now ends.  Offsets never change, and what was written
without a commit is not part of the log.

One writer appends at a time; any number of readers may follow.  A reader's
position is one offset per partition, which Spark keeps in its checkpoint.  The
option ``startingOffsets``, a JSON object of partition to offset, replays from there.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamArrowWriter,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)

STORED = pa.schema([("message_id", pa.int64()), ("received_at", pa.timestamp("us", "UTC")), ("value", pa.string())])
SCHEMA = "topic_partition int, log_offset bigint, message_id bigint, received_at timestamp, value string"


@dataclass
class Piece(InputPartition):
    """Messages of one partition in one file: its offsets from ``start`` on, of which those in [``since``, ``until``) are wanted."""

    partition: int
    start: int
    file: str
    since: int
    until: int


@dataclass
class Written(WriterCommitMessage):
    """What a task wrote: (partition, file, messages, last message id) in order."""

    task: int
    files: list[tuple[int, str, int, int]]


class Log:
    """The files and commits of a log folder."""

    def __init__(self, path: str):
        # Hadoop writes local folders as file:/x, others know file:///x.
        self.files, self.root = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))

    def commits(self) -> list[str]:
        found = self.files.get_file_info(fs.FileSelector(f"{self.root}/commits", allow_not_found=True))
        return sorted(info.path for info in found if info.path.endswith(".json"))

    def commit_at(self, path: str) -> dict:
        with self.files.open_input_stream(path) as stream:
            return json.loads(stream.read())

    def head(self) -> dict:
        """``ends``: per partition the next offset and the last message id; ``batches``: the last batch of each stream."""
        commits = self.commits()
        return self.commit_at(commits[-1]) if commits else {"ends": {}, "batches": {}, "files": []}

    def append(self, written: list[Written], stream: str | None = None, batch: int = 0) -> None:
        """Give the written files the next offsets, in the order of their tasks, unless the batch is held already."""
        head = self.head()
        ends, batches, files = head["ends"], head["batches"], []
        if stream and batches.get(stream, -1) >= batch:
            return
        for message in sorted((w for w in written if w), key=lambda w: w.task):
            for partition, file, count, last in message.files:
                start = ends.get(str(partition), [0, 0])[0]
                files.append([partition, start, count, file])
                ends[str(partition)] = [start + count, last]
        if stream:
            batches[stream] = batch
        self.files.create_dir(f"{self.root}/commits")
        draft = f"{self.root}/commits/{uuid.uuid4().hex}.draft"
        with self.files.open_output_stream(draft) as out:
            out.write(json.dumps({"ends": ends, "batches": batches, "files": files}).encode())
        self.files.move(draft, f"{self.root}/commits/{len(self.commits()):012d}.json")

    def pieces(self, since: dict[str, int], until: dict[str, int]) -> list[Piece]:
        """The files that hold the offsets between two positions, found from the newest commit backwards."""
        missing, found = {p: end for p, end in until.items() if end > since.get(p, 0)}, []
        for path in reversed(self.commits()):
            if not missing:
                break
            for partition, start, count, file in reversed(self.commit_at(path)["files"]):
                key = str(partition)
                if start < missing.get(key, 0):
                    first = max(start, since.get(key, 0))
                    if first < min(start + count, until[key]):
                        found.append(Piece(partition, start, file, first, min(start + count, until[key])))
                    missing[key] = start
                    if start <= since.get(key, 0):
                        del missing[key]
        return found[::-1]

    def read(self, piece: Piece) -> Iterator[pa.RecordBatch]:
        """The wanted messages of a file; row groups before them are skipped."""
        with pq.ParquetFile(self.files.open_input_file(f"{self.root}/{piece.file}")) as file:
            offset, groups = piece.start, []
            for group in range(file.num_row_groups):
                rows = file.metadata.row_group(group).num_rows
                if offset + rows <= piece.since and not groups:
                    offset += rows
                else:
                    groups.append(group)
            for batch in file.iter_batches(row_groups=groups):
                first, last = max(piece.since - offset, 0), min(piece.until - offset, batch.num_rows)
                if first < last:
                    part = batch.slice(first, last - first)
                    offsets = pa.array(range(offset + first, offset + last), pa.int64())
                    partition = pa.repeat(pa.scalar(piece.partition, pa.int32()), len(offsets))
                    yield pa.RecordBatch.from_arrays([partition, offsets, *part.columns], names=["topic_partition", "log_offset", *STORED.names])
                offset += batch.num_rows


class LogReader(DataSourceReader):
    """Reads what the log holds now, from ``startingOffsets`` on."""

    def __init__(self, options: dict[str, str]):
        self.log, self.start = Log(options["path"]), json.loads(options.get("startingOffsets", "{}"))

    def ends(self) -> dict[str, int]:
        return {partition: end for partition, (end, _) in self.log.head()["ends"].items()}

    def partitions(self) -> list[Piece]:
        return self.log.pieces(self.start, self.ends())

    def read(self, partition: Piece) -> Iterator[pa.RecordBatch]:
        return self.log.read(partition)


class LogStreamReader(DataSourceStreamReader):
    """Reads the messages between two positions, each an offset per partition."""

    def __init__(self, options: dict[str, str]):
        self.reader = LogReader(options)

    def initialOffset(self) -> dict[str, int]:
        return self.reader.start

    def latestOffset(self) -> dict[str, int]:
        return self.reader.ends()

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[Piece]:
        return self.reader.log.pieces(start, end)

    def read(self, partition: Piece) -> Iterator[pa.RecordBatch]:
        return self.reader.read(partition)


class LogWriter(DataSourceArrowWriter, DataSourceStreamArrowWriter):
    """Appends messages; those of a partition keep the order of the tasks and of the rows in them."""

    def __init__(self, options: dict[str, str]):
        self.path, self.stream = options["path"], options.get("writer", "stream")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        log, task = Log(self.path), TaskContext.get().partitionId()
        log.files.create_dir(f"{log.root}/messages")
        open_, held = {}, {}
        for batch in iterator:
            table = pa.Table.from_batches([batch])
            for partition in table.column("topic_partition").unique().to_pylist():
                rows = table.filter(pa.compute.equal(table.column("topic_partition"), partition)).select(STORED.names).cast(STORED)
                if partition not in open_:
                    file = f"messages/{uuid.uuid4().hex}.parquet"
                    open_[partition] = pq.ParquetWriter(log.files.open_output_stream(f"{log.root}/{file}"), STORED)
                    held[partition] = [file, 0, 0]
                open_[partition].write_table(rows)
                held[partition][1:] = held[partition][1] + rows.num_rows, rows.column("message_id")[-1].as_py()
        for writer in open_.values():
            writer.close()
            writer.file_handle and writer.file_handle.close()
        return Written(task, [(partition, *found) for partition, found in held.items()])

    def commit(self, messages: list[Written], batchId: int | None = None) -> None:
        Log(self.path).append(messages, None if batchId is None else self.stream, batchId or 0)

    def abort(self, messages: list[Written], batchId: int | None = None) -> None:
        """Files without a commit are not part of the log."""


class TopicLog(DataSource):
    """``topic_partition, log_offset, message_id, received_at, value``; offsets are given when messages are written."""

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> LogReader:
        return LogReader(self.options)

    def streamReader(self, schema) -> LogStreamReader:
        return LogStreamReader(self.options)

    def writer(self, schema, overwrite: bool) -> LogWriter:
        if overwrite:
            raise ValueError("a log is only appended to")
        return LogWriter(self.options)

    def streamWriter(self, schema, overwrite: bool) -> LogWriter:
        return LogWriter(self.options)
