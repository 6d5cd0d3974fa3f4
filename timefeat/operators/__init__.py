"""Core operators: aggregates, tiled, continuous and periodic windows, as-of joins."""
