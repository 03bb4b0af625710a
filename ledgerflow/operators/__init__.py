"""DataFrame operators: decoding, dimensions, as-of lookups, windows, leaderboards and reports."""
