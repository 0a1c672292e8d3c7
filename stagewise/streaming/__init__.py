"""Structured Streaming jobs over the arriving lifecycle event log.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Outputs written from ``foreachBatch`` are keyed
by the micro-batch id and replaced, never appended, so a batch that runs
again after a failure overwrites its own earlier attempt.
"""
