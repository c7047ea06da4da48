"""Readers: stored tables, raw log files, and the topic as a stream."""
