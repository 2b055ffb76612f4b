"""Traffic, engagement and sales reports."""
