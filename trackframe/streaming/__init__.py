"""Structured Streaming jobs with checkpointed, restartable progress.

Every job reads a landing folder with the file source, keeps its state in the
checkpoint, and writes each micro-batch with ``foreachBatch`` into a folder
named after the batch id, overwriting it. A batch replayed after a failure
therefore rewrites the same folder: output is exactly once per batch.
"""
