"""Structured Streaming jobs: windowed rollups, session chains, alert state, producers."""
