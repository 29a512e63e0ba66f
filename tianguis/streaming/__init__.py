"""Streaming jobs. Each processes the files that have arrived since its last run, then stops.

Spark checkpoints which files each micro-batch read and replays an interrupted batch. Every sink
here is idempotent, which gives exactly-once semantics. Reports can be revised years later, so there
are no watermarks and late data is never dropped.
"""
