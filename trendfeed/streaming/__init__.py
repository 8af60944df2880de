"""Structured Streaming jobs: ingest, publish, monitors and incremental tables.

Every query checkpoints its source offsets, so a restart resumes where the last
committed micro-batch ended. Sinks written from ``foreachBatch`` write each batch into
its own ``batch_id=<n>`` folder with overwrite, so a batch replayed after a crash
replaces its earlier output instead of adding to it.
"""
