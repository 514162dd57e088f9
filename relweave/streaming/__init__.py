"""Structured Streaming jobs: each micro-batch is merged into versioned tables.

A stream is read from files (``readStream``), and every micro-batch is handed
to ``foreachBatch``. The handler writes the state after the batch as version
``batch_id + 1`` of a snapshot table and only then marks it committed, so a
restart that replays a batch (Spark's checkpoint guarantees each batch is
delivered again until it completes) finds the version committed and skips
it: no row is lost or applied twice. Results that depend on a global order
(ids numbered in key order) are derived from the merged state, so they do not
depend on arrival order.
"""
