"""Structured Streaming queries: continuous ingest, live last locations,
live treated rows and a live daily state summary. Every query is
checkpointed; file sinks commit each micro-batch exactly once, and
``foreachBatch`` sinks write each batch to its own folder so a replayed batch
overwrites rather than repeats."""
