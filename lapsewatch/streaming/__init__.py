"""Structured Streaming versions of session ingest, client rollup and the access log.

Each job reads a folder of Parquet files as a stream, keeps its progress
in a checkpoint folder, and writes every micro-batch idempotently (a
replayed batch replaces what it wrote before), so a restart after a failure
neither loses nor repeats rows.
"""
