"""Sales analytics on keyed logs with Spark: strict decoding, as-of enrichment,
dead letters, exact windowed totals and leaderboards, shared by batch and
Structured Streaming jobs."""

__version__ = "0.1.0"
