"""Product purchase analysis and recommendation jobs."""
