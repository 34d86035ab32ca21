"""Structured Streaming versions of the ingestion and current-state jobs.

Every stream keeps its progress in a checkpoint folder; sinks are either Spark's
file sink (exactly-once through its own log) or ``foreachBatch`` writers keyed
by the micro-batch id, so a batch replayed after a restart overwrites its own
output instead of adding to it.
"""
