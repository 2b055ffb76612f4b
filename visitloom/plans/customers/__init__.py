"""Customer value and segmentation jobs."""
