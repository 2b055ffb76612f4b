"""Evaluation metrics. They take scored rows, not models, so they also work on logged scores."""
