"""Searching the stored documents reads only the files and months that can hold hits."""

from __future__ import annotations

from honeyflow.operators import documents as D
from honeyflow.plans import archive
from honeyflow.sources.tables import TOPIC_MESSAGES, load


def words(text):
    return set("".join(c if c.isalnum() else " " for c in (text or "").lower()).split())


def test_rejected_documents_are_quarantined(spark, medium):
    store = archive.document_store(spark, medium, "firewall")
    rejects = D.conform_rejects(load(spark, medium, TOPIC_MESSAGES), "firewall", "conform_firewall_docs")
    stored = spark.read.parquet(f"{store}/rejects").drop("batch_id")
    rows = lambda df: sorted((r["source_ref"], r["reason"], bytes(r["raw"])) for r in df.collect())
    assert rows(stored) == rows(rejects) != []
