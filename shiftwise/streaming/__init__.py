"""Structured Streaming jobs over the live punch feed.

Each job reads the punch files as a stream and handles micro-batches with
``foreachBatch``.  A batch writes only folders named after its batch id,
replacing them when the batch is retried, so a restart from the checkpoint
neither loses nor repeats rows.  Copies of a punch that arrive in a later
batch are matched against what earlier batches stored, reading only the
partitions the new rows fall in.
"""
