"""Structured Streaming jobs over landing run exports and run lists.

Every job keeps its progress in a checkpoint folder, so a restart after a
stop resumes from the last committed micro-batch.  Outputs are written
either through Spark's exactly-once file sink or, inside ``foreachBatch``,
to paths keyed by the micro-batch id, so a replayed micro-batch rewrites
what it wrote before instead of adding to it.
"""
