"""Offline evaluation of earlier models from their logged scores."""
