"""Structured Streaming forms of the incremental jobs.

Each job reads a lab table as a file stream, keeps its state in the streaming
state store or in the output table itself, writes through ``foreachBatch``
and is safe to restart from its checkpoint: a micro-batch that is replayed
after a failure writes nothing twice.  The job functions of
:mod:`ephysflow.streaming.jobs` run a stream until the available input is
processed (``availableNow``); the ones taking a work folder then return the
result table.
"""
