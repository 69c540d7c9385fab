"""Structured Streaming jobs that incrementally update warehouse tables.

Rows can arrive weeks late and must not be dropped, so a watermark could never evict state from a state store.
The target table holds the state instead: each micro-batch is merged into the partitions it affects.
"""
