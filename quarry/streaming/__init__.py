"""Structured Streaming forms of the incremental jobs.

Each stream reads landed rows with ``readStream``, processes every micro-batch with the
batch operators inside ``foreachBatch``, and appends the result to a log partitioned by
batch id. A replayed batch (``foreachBatch`` is at-least-once) overwrites only its own
partition, so each batch lands exactly once; the table readers see is a view over the
log that resolves keys (first delivery wins, latest recomputation wins).
"""
