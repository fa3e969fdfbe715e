"""Incremental and streaming ingestion of arriving daily shards."""
