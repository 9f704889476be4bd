"""Structured Streaming jobs: word counts per interval, sliding window, running
totals and hot words over line and message streams, plus access-log and HTTP
capture streams.

Every job reads a stream, runs until the input available at start is
processed (``availableNow``), and returns the current result as a batch
DataFrame.  Results are written through idempotent sinks keyed by batch id,
and offsets and state live in a checkpoint, so a rerun or a restart never
counts a record twice.
"""
