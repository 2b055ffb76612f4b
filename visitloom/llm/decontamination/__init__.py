"""Detect verbatim or paraphrased benchmark items in a corpus. The entry point is ``search``."""
