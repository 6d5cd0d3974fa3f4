"""Readers: table scans, range scans with partition pruning, stream decoding, landing."""
