"""Session-level purchase and transaction count prediction."""
