"""timefeat: point-in-time machine-learning features on Spark DataFrames.

The package turns event tables and streams into feature tables and answers
one question for whole spines at once: for this entity at this time, what
were its feature values, using only data available by then?

Layout:
  sources     readers, range scans with partition pruning, stream decoders,
              push landing and feature-table ingest
  functions   column-level feature functions (distances, similarity, ...)
  operators   aggregates, tiled/continuous/periodic windows, as-of joins
  plans       the feature views, derived views and feature services
  streaming   Structured Streaming jobs that keep features current
  sinks       per-period backfills, snapshots and tile compaction
  corpus      documentation corpus preparation jobs
"""

__all__ = ["timeutil", "session"]
