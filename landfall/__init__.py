"""landfall: clickstream ingestion and analytics on Spark.

Raw tab-separated action logs are normalised into typed rows and published as
JSON messages; the message topic is landed exactly once as Parquet partitioned
by event day and hour, with a success marker per partition. The same
DataFrame transforms serve batch backfills and Structured Streaming, and a set
of analytics runs over the landed rows.
"""
