"""Readers and writers: input tables, streams, landed files and sinks."""
