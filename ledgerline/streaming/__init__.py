"""Structured Streaming versions of the store's running figures and intake.

Each query keeps its running state in Spark's checkpointed state store and
emits changed keys per micro-batch into an append-only log (one folder per
query). Reading the log keeps the newest row per key, so replaying a
micro-batch after a failure, or restarting from the checkpoint, never
double counts.
"""
