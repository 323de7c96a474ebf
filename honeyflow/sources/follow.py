r"""Following log files while programs write to them, as a Spark stream.

``follow_log_files`` delivers every line once its line end is written, with the
file it came from and its true byte offset.  A file is known by its number in the
file system, so one that is renamed when logs rotate is read to its end under
its first name, and its successor from the start.  A file that was truncated, or
replaced by one that starts differently, is read from byte 0 again.  The files
must lie where the driver and all executors see them.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from fnmatch import fnmatch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from honeyflow.session import configure

FORMAT = "followed_logs"
FIELDS = ["file_path", "byte_offset", "ingest_time", "line"]
HEAD = 256  # bytes at a file's start that tell it from a later one
BLOCK = 1 << 20
SPLIT_BYTES = 64 << 20  # new bytes of a file that one task reads
OPEN_BYTES = 1 << 20  # what opening a file counts for when small ones share a task
BATCH_BYTES = 4 << 20


def follow_log_files(spark: SparkSession, folder: str, pattern: str, tag: str, position: str,
                     fail_on_data_loss: bool = True) -> DataFrame:
    """Lines of the growing files in ``folder`` whose names match ``pattern``, as collected lines tagged ``tag``.

    ``position`` is a folder for the names of the files followed so far; give each
    query one of its own, as with its checkpoint.  How far each file was read is in the checkpoint.
    Lines deleted before they could be read stop the query, or are passed over
    if ``fail_on_data_loss`` is false.
    """
    configure(spark).dataSource.register(FollowedLogs)
    stream = spark.readStream.format(FORMAT).options(
        folder=folder, pattern=pattern, position=position, failondataloss=str(fail_on_data_loss).lower()).load()
    return stream.select(F.lit(tag).alias("tag"), *FIELDS)


class FollowedLogs(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "file_path string, byte_offset bigint, ingest_time timestamp, line binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LogFollower(local_path(self.options["folder"]), self.options["pattern"], local_path(self.options["position"]),
                           self.options["failondataloss"] == "true")


def local_path(path: str) -> str:
    return path.removeprefix("file://").removeprefix("file:")


@dataclass
class Stretch:
    """Lines that start in ``[begin, end)`` of a file; the first one does unless ``inside`` a line."""
    path: str
    number: int
    begin: int
    end: int
    inside: bool
    found: int


@dataclass
class Share(InputPartition):
    """What one task reads: part of a large file, or many small ones."""
    stretches: list[Stretch]


class LogFollower(DataSourceStreamReader):
    """Positions are ``{key: file}``: where a file's complete lines end, its first name and its start."""

    def __init__(self, folder: str, pattern: str, position: str, strict: bool):
        self.folder, self.pattern, self.strict = folder, pattern, strict
        self.journal = os.path.join(position, "followed.json")

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        before = self._recall()
        known = {int(key.split("-")[0]): (key, file) for key, file in sorted(before.items(), key=lambda kv: int(kv[0].split("-")[1]))}
        now = {}
        with os.scandir(self.folder) as entries:
            files = [(e.path, e.stat()) for e in entries if e.is_file()]
        for path, status in files:
            key, file = known.get(status.st_ino, (f"{status.st_ino}-0", None))
            if file and not (status.st_size >= file["end"] and same_start(path, file["start"])):
                key, file = f"{status.st_ino}-{int(key.split('-')[1]) + 1}", None
            if file is None and not fnmatch(os.path.basename(path), self.pattern):
                continue
            file = file or {"path": path, "end": 0, "start": "", "found": 0}
            end = last_line_end(path, file["end"], status.st_size)
            if end != file["end"]:
                file = file | {"end": end, "start": start_of(path, min(end, HEAD)), "found": time.time_ns() // 1000}
            now[key] = file
        now = dict(sorted(now.items()))
        if now != before:
            os.makedirs(os.path.dirname(self.journal), exist_ok=True)
            with open(self.journal + ".new", "w") as out:
                json.dump(now, out)
            os.replace(self.journal + ".new", self.journal)
        return now

    def _recall(self) -> dict:
        try:
            with open(self.journal) as kept:
                return json.load(kept)
        except FileNotFoundError:
            return {}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        shares, room = [], 0
        for key, file in end.items():
            begin = start.get(key, {"end": 0})["end"]
            for at in range(begin, file["end"], SPLIT_BYTES):
                part = Stretch(file["path"], int(key.split("-")[0]), at, min(at + SPLIT_BYTES, file["end"]), at > begin, file["found"])
                cost = part.end - part.begin + OPEN_BYTES
                if cost > room:
                    shares.append(Share([]))
                    room = SPLIT_BYTES
                shares[-1].stretches.append(part)
                room -= cost
        return shares

    def read(self, share: Share) -> Iterator[pa.RecordBatch]:
        for part in share.stretches:
            yield from self._lines(part)

    def _lines(self, part: Stretch) -> Iterator[pa.RecordBatch]:
        path = self._present_name(part)
        if path is None:
            return
        found = datetime.fromtimestamp(part.found / 1e6, timezone.utc)
        at, held, size = part.begin, [], 0
        with open(path, "rb", buffering=BLOCK) as file:
            if part.inside:  # the line that the split cuts belongs to the one before
                file.seek(at - 1)
                at += len(file.readline()) - 1
            file.seek(at)
            while at < part.end:
                line = file.readline()
                if not line.endswith(b"\n"):
                    self._lost(part)
                    break
                held.append((at, line[:-1]))
                at, size = at + len(line), size + len(line)
                if size >= BATCH_BYTES:
                    yield batch_of(part.path, found, held)
                    held, size = [], 0
        if held:
            yield batch_of(part.path, found, held)

    def _present_name(self, part: Stretch) -> str | None:
        """The file's name now; logs may have rotated since the batch was planned."""
        with os.scandir(self.folder) as entries:
            names = [e.path for e in entries if e.inode() == part.number]
        if not names:
            self._lost(part)
        return names[0] if names else None

    def _lost(self, part: Stretch) -> None:
        if self.strict:
            raise RuntimeError(f"{part.path} lost lines from byte {part.begin} to {part.end} before they were read; "
                               "follow it with fail_on_data_loss=False to go on without them")


def batch_of(path: str, found: datetime, lines: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([path] * len(lines)), pa.array([at for at, _ in lines], pa.int64()),
         pa.array([found] * len(lines), pa.timestamp("us", "UTC")), pa.array([line for _, line in lines], pa.binary())], FIELDS)


def last_line_end(path: str, begin: int, size: int) -> int:
    """Where the last complete line between ``begin`` and ``size`` ends; ``begin`` if none does."""
    with open(path, "rb") as file:
        high = size
        while high > begin:
            low = max(begin, high - BLOCK)
            file.seek(low)
            found = file.read(high - low).rfind(b"\n")
            if found >= 0:
                return low + found + 1
            high = low
    return begin


def start_of(path: str, size: int) -> str:
    """The size and a digest of a file's first bytes."""
    with open(path, "rb") as file:
        return f"{size}:{hashlib.sha256(file.read(size)).hexdigest()[:16]}"


def same_start(path: str, start: str) -> bool:
    return not start or start_of(path, int(start.split(":")[0])) == start
