"""Documentation corpus preparation: scan, declarations, elements, chunks, ids, URLs, texts."""
