"""Weather-station analytics on Spark.

Raw JSON polls of an observation feed and a station-list feed are landed,
flattened into typed time series, deduplicated to the newest version of each
reading, cleaned of missing-value codes and published as a station dimension
with hourly, enriched, daily and latest-conditions facts, guarded by
data-quality checks. Everything runs as DataFrame and Structured Streaming
operations.
"""
