"""Batch jobs that modify a `Warehouse`. Each job is idempotent and commits atomically."""
