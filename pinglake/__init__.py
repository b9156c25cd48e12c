"""pinglake: courier location pings on Spark.

Validate and ingest location messages in batch or as a stream, answer
last-known-location lookups, export daily increments to a partitioned data
lake and refine them through raw, treated and final layers into daily counts
of orders and couriers per delivery state.

Every transform is a function from DataFrame to DataFrame (or Column to
Column), so batch jobs and Structured Streaming queries share the same code.
"""

__version__ = "0.1.0"
