"""Incremental maintenance with Structured Streaming.

Every flow is a file stream with its own checkpoint, run with
``trigger(availableNow=True)``: it processes what is new, then stops.  A
change log takes each micro-batch in a partition of its own, which a retry
overwrites; a keyed table switches to its new buckets in one step.
"""
