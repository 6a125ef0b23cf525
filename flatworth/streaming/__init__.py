"""Streaming jobs. Each processes the available data and returns its table, or keeps running at the ``every`` interval.

Records may arrive arbitrarily late and keys never expire, so a watermark could never evict state from Spark's
state store. The jobs keep their state in versioned tables instead, where it can also be queried, and where
duplicates within a batch are merged before any shuffle.

Every commit is tagged with its micro-batch and computed from the table versions preceding that batch. Replays
after a restart are therefore idempotent: only the missing commits are applied.
"""
