"""Structured Streaming form of the indicator-trend jobs.

A landing folder receives the landing log as files, each holding the lines
that landed in one period (an hour); the file source reads one file per
micro-batch in arrival order.  The stateless steps (parsing, extraction,
feed selection) are the same column expressions as the archive run; hourly
counts are a watermarked window aggregation in append mode, and the
per-token trend history and alert cooldown live in one keyed state table.
"""
