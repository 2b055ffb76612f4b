"""Substring deduplication using a distributed suffix sort. The entry point is ``dedup``."""
