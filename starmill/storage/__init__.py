"""Job storage: scratch tables, final outputs, and incrementally updated tables."""
