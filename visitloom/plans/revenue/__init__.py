"""Revenue models and forecasts."""
