"""Structured Streaming forms of the landing, deduplication, bucketing, weather, enrichment and mart jobs."""
