"""Structured Streaming versions of the ingest and upsert jobs.

Each job reads new files from a landing folder with a fixed schema, keeps its
progress in a checkpoint folder and can be stopped and restarted at any point:
the file sink's log or an idempotent ``foreachBatch`` merge keeps every input
row applied exactly once.
"""
