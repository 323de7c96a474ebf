"""The jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``ingest`` works on collected log lines, ``archive`` on bus messages and
documents, ``agent`` and ``predictions`` on bursts and triage, ``rollups`` and
``metrics`` on summaries and counter series, ``context`` on per-event context,
the entity graph, host health and attack chains, and ``streams`` runs the
streaming versions.  Each module lists its jobs in ``JOBS``.
"""
