"""Structured Streaming jobs over the event log.

Every job reads the log as a stream of Parquet files with the envelope
schema, keeps its state in Spark's state store under a checkpoint folder, and
writes each micro-batch with ``foreachBatch`` into its own ``batch_id=N``
folder in overwrite mode, so a micro-batch replayed after a failure replaces
its earlier output instead of duplicating it. Readers reduce the update log to
the latest revision per key (see ``latest_revisions``).
"""
