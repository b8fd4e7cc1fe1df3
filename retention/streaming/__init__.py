"""Structured Streaming jobs over arriving files.

Every job writes through ``foreachBatch`` into a folder with one partition
per micro-batch (``batch_id=N``).  A batch replayed after a restart reads the
same files (its offsets are logged before it runs) and the same state
version, so it rewrites its own partition with identical rows: a replay is
harmless and nothing is lost or doubled.  Readers resolve the partitions
into the current table.
"""
