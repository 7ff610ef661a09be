"""Readers and writers for input tables, response payloads, stored tables, CSV files and shards."""
