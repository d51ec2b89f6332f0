"""earshot: listening-history analytics on Spark.

Turns player samples and posted play payloads into deduplicated plays,
places them on a 0.1-degree grid, joins hourly weather, and builds the
artist, weather, location and album marts, dashboard summaries, data
checks and a run log, with DataFrames and Structured Streaming.
"""

__version__ = "0.1.0"
