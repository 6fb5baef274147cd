"""Structured Streaming jobs over landed feed files.

Each micro-batch is processed with ``foreachBatch`` and writes its results to
a folder of its own (one per batch attempt), recorded in an append-only log
table. A batch reads the newest recorded result of an earlier batch, so a
replayed batch recomputes the same result from the same input and a restart
from the checkpoint resumes after the last complete batch. Nothing written
before is overwritten or removed.
"""
