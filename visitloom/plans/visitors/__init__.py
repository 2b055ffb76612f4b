"""Visitor conversion and churn jobs."""
