"""Structured Streaming jobs.

Every job takes a checkpoint path and writes through ``foreachBatch`` with
idempotent, batch-numbered writes, so a micro-batch that is retried after a
failure replaces its own output instead of adding to it, and a restart on the
same checkpoint resumes where the last committed batch ended.
"""
