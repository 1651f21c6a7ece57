"""Structured Streaming jobs: enrich, score, persist, end to end, daily counts, dashboard refresh."""
