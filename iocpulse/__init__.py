"""iocpulse: trending security indicators in social-media posts, on Spark.

The library turns a landing log of raw JSON messages into posts, picks out
security indicators (SHA-256 hashes, analysis-site links, Windows and Unix
file paths), counts them per event-time hour, labels each hourly count as
rising, falling or steady against the token's recent history, and emits
rate-limited alerts and search-index documents.  Every step is a
``DataFrame -> DataFrame`` function, so the same code serves archive (batch)
runs and Structured Streaming runs.

Sub-packages:

``functions``  column expressions (parsing, indicator rules, trend rule)
``sources``    archive and stream readers for the landing log and state tables
``operators``  table-level steps: posts, tokens, counts, trends, feed, reports
``plans``      whole jobs built from the operators (archive, resume)
``streaming``  Structured Streaming jobs and the keyed trend and alert state
``sinks``      outbox, quarantine, counts table and search-index writers
"""

from iocpulse.config import Defaults

__all__ = ["Defaults"]
