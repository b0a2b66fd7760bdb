"""Structured Streaming jobs: each new landed file is taken exactly once.

Every job keeps its progress in a checkpoint folder; a restart after a stop
resumes from it, re-taking nothing already committed and losing nothing.
Sinks are either the Parquet file sink (whose commit log makes appends
exactly-once) or a batch writer that is idempotent per micro-batch.
"""
