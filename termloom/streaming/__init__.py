"""Structured Streaming jobs that incrementally update stored results.

Results do not depend on batch boundaries, arrival order, duplicate deliveries or restarts. Late
data is always accepted, so no job sets a watermark. State is stored in RocksDB unless the session
configures another state store provider.
"""
