"""Structured Streaming jobs that keep feature tables current.

Every job reads an append-only source as a stream and writes through a
checkpoint, so a restart neither loses nor repeats input. Stateful results
are maintained by recomputation from the exactly-once event log (the
decoded stream table): each micro-batch recomputes the tiles or rows its
events touch and appends them under ``(_batch, _wid)``; readers keep the
newest version of each tile or row. Late and retried records therefore
end up in the same final result as a batch run over the log.
"""
