"""Compact binary storage for token ids. The entry point is ``dataset``."""
