"""Structured Streaming jobs: live ingest, continuous alerts, daily summary and silver merge.

Each job takes a streaming DataFrame and its output and checkpoint folders
and returns the started ``StreamingQuery``.  Sinks are either file sinks in
append mode (exactly once through the checkpoint) or ``foreachBatch`` writers
whose output for a micro-batch is the same when the batch is replayed after a
failure, so a stop and restart neither loses nor repeats rows.
"""
