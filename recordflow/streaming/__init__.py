"""Checkpointed streaming versions of the jobs: running aggregates, ingest, consumers."""
