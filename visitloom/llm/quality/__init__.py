"""A quality classifier trained on heuristics instead of labels; entry point: ``classifier``."""
