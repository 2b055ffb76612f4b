"""Aggregate reports implemented as DataFrame transformations."""
