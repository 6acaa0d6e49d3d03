"""Streaming entry points that incrementally update stored tables as new source files arrive.

Each job processes the data that has arrived since its last run against the same output folder and
returns the updated table. Processing is exactly-once: Spark replays an interrupted micro-batch
from the checkpoint, and writes to a stored table are idempotent per batch. No watermarks are used,
because CRM rows can be backdated by years and late data must not be dropped.
"""
