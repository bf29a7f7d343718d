"""Incremental loads of arrival files with Structured Streaming."""

from borderstar.streaming.ingest import (
    arrival_stream,
    fact_batch_writer,
    ingest_fact,
    run_until_caught_up,
    read_ingested_fact,
    upsert_latest_versions,
    read_latest_versions,
    compact_latest_versions,
    maintain_daily_port_counts,
    read_daily_port_counts,
)

__all__ = [
    "arrival_stream",
    "fact_batch_writer",
    "ingest_fact",
    "run_until_caught_up",
    "read_ingested_fact",
    "upsert_latest_versions",
    "read_latest_versions",
    "compact_latest_versions",
    "maintain_daily_port_counts",
    "read_daily_port_counts",
]
