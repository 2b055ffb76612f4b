"""Web archives (WARC 1.1, ISO 28500) and derived records. The entry point is ``derivatives``."""
