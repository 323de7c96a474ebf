"""Following files that grow, rotate and are truncated.  All lines are made up."""

from __future__ import annotations

import pytest

from honeyflow.sources import follow


@pytest.fixture
def follower(spark, tmp_path):
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()

    def run(**options):
        """One run of the stream from where the last one stopped; returns all lines so far."""
        stream = follow.follow_log_files(spark, f"file://{logs}", "*.log", "honeypot.cowrie", str(tmp_path / "position"), **options)
        stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "checkpoint")) \
            .trigger(availableNow=True).start().awaitTermination()
        rows = spark.read.parquet(out).collect()
        assert all(r["tag"] == "honeypot.cowrie" and r["ingest_time"] for r in rows)
        return sorted((r["file_path"].rpartition("/")[2], r["byte_offset"], bytes(r["line"])) for r in rows)
    return logs, run


def append(path, data):
    with open(path, "ab") as file:
        file.write(data)


def test_lines_arrive_once_while_files_grow_and_rotate(follower):
    logs, run = follower
    log = logs / "a.log"
    append(log, b"one\r\n\n\xff tw")
    append(logs / "other.txt", b"not followed\n")
    first = [("a.log", 0, b"one\r"), ("a.log", 5, b"")]
    assert run() == first
    assert run() == first
    append(log, b"o\nlast of the old fi")
    log.rename(logs / "a.log.1")
    append(logs / "a.log.1", b"le\n")
    append(log, b"successor\n")
    second = first + [("a.log", 6, b"\xff two"), ("a.log", 12, b"last of the old file")]
    assert run() == sorted(second + [("a.log", 0, b"successor")])
    append(logs / "a.log.1", b"straggler\n")
    assert run() == sorted(second + [("a.log", 0, b"successor"), ("a.log", 33, b"straggler")])


def test_truncated_files_start_again(follower):
    logs, run = follower
    append(logs / "a.log", b"first\nsecond\n")
    before = run()
    (logs / "a.log").write_bytes(b"new\n")
    assert run() == sorted(before + [("a.log", 0, b"new")])
    (logs / "a.log").write_bytes(b"other\nlines, and more of them\n")  # longer than before
    assert run() == sorted(before + [("a.log", 0, b"new"), ("a.log", 0, b"other"), ("a.log", 6, b"lines, and more of them")])


def test_splits_cut_no_line(tmp_path, monkeypatch):
    (tmp_path / "a.log").write_bytes(b"".join(b"x" * (i % 9) + b"\n" for i in range(200)) + b"unfinished")
    monkeypatch.setattr(follow, "BLOCK", 7)
    for split in (1, 5, 64):
        monkeypatch.setattr(follow, "SPLIT_BYTES", split)
        reader = follow.LogFollower(str(tmp_path), "*.log", str(tmp_path / "position"), True)
        lines = [row for part in reader.partitions({}, reader.latestOffset()) for batch in reader.read(part) for row in batch.to_pylist()]
        assert [len(r["line"]) for r in lines] == [i % 9 for i in range(200)]
        assert [r["byte_offset"] for r in lines[:3]] == [0, 1, 3]


def test_lines_deleted_before_reading_are_reported(tmp_path):
    log = tmp_path / "a.log"
    log.write_bytes(b"gone\n")
    reader = follow.LogFollower(str(tmp_path), "*.log", str(tmp_path / "position"), True)
    (part,) = reader.partitions({}, reader.latestOffset())
    log.write_bytes(b"")
    with pytest.raises(RuntimeError, match="lost lines"):
        list(reader.read(part))
    log.unlink()
    assert list(follow.LogFollower(str(tmp_path), "*.log", str(tmp_path / "position"), False).read(part)) == []
