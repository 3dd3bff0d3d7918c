"""Structured Streaming versions of the recurring loads.

Every stream reads a landing folder of Parquet files with one file per
micro-batch, applies the batch with foreachBatch, and keeps its state and
results in versioned tables (see store.VersionedTable): a batch writes
version = batch id with dynamic partition overwrite, so a batch replayed
after a failure rewrites the same version and nothing is applied twice.
"""
