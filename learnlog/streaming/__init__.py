"""Structured Streaming jobs over the answer log.

Every job reads the log as a file stream with a declared schema and processes
micro-batches in `foreachBatch`, writing through idempotent partition
replacement, so replaying a batch after a failure or restarting from the
checkpoint leaves the same tables. Late answers are never dropped: the
stateful jobs recompute exactly the keys a batch touches from the stored
answers, and the active-actor counts keep their distinct set in the state store.
"""
