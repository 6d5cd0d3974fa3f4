"""Writers: per-period feature history, latest-value snapshots and tile compaction."""
