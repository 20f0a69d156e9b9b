"""Structured Streaming jobs that incrementally maintain the link, edge, member and activity tables.

Each job returns configured writers; the caller sets the trigger and starts them. A job restarted
from the same checkpoint resumes with exactly-once semantics. No job uses a watermark, because
late links must always be accepted, so state grows with the data and should be stored in RocksDB.
"""
