"""Incremental jobs on Structured Streaming.

Both jobs use ``foreachBatch`` with merges that are idempotent per
micro-batch, so a restart from the checkpoint neither loses nor repeats
output even when a batch ran but its commit was not yet recorded.  Neither
keeps unbounded streaming state: the written tables are the state.
"""
