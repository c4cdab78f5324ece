"""Reports on fraud rates, breakdowns and trends."""
