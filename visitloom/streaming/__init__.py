"""Streaming queries that update tables incrementally as sessions arrive.

Sessions can arrive months late and must still be counted, so no query uses a watermark. Writers
are returned unstarted: run them with ``runs.run_available_now`` or with any trigger.
"""
