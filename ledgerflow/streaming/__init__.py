"""Structured Streaming jobs: enrichment with dead letters and windowed totals, exactly once."""
