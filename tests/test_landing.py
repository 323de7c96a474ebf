"""Raw landed files read as collected lines."""

from __future__ import annotations

import os
import tempfile


from honeyflow.operators import normalize as N
from honeyflow.sources.landing import journal_unit, read_landed_lines


def test_landed_lines_keep_bytes_and_positions(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Made-up honeypot lines for the test, one with an invalid UTF-8 byte.
    with open(os.path.join(folder, "cowrie.json"), "wb") as fh:
        fh.write(b'{"eventid": "cowrie.login.failed", "src_ip": "1.2.3.4"}\n')
        fh.write(b'{"eventid": "cowrie.command.input", "input": "ls\xff"}\n')
        fh.write(b"[1]\n")
    lines = read_landed_lines(spark, os.path.join(folder, "*.json"), N.COWRIE_TAG)
    rows = sorted(lines.collect(), key=lambda r: r["byte_offset"])
    assert [r["byte_offset"] for r in rows] == [0, 1, 2]
    assert rows[1]["line"].endswith(b'ls\xff"}')
    parsed = {r["byte_offset"]: r for r in N.parse_cowrie(lines).collect()}
    assert parsed[0]["severity"] == "medium" and parsed[1]["command"] == "ls"
    assert parsed[2]["reject_reason"] == "not_json_object"


def test_journal_unit_filter(spark):
    df = spark.createDataFrame([("system.journal", b'{"_SYSTEMD_UNIT": "ssh.service"}'),
                                ("system.journal", b'{"_SYSTEMD_UNIT": "cron.service"}')],
                               "tag string, line binary")
    got = journal_unit(df).collect()
    assert len(got) == 1 and got[0]["tag"] == "system.auth"
