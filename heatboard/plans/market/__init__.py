"""Jobs that compare instruments within a universe or across the market."""
