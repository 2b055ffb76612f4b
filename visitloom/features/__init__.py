"""Feature tables and labels per session, customer, visitor, campaign day and product."""
