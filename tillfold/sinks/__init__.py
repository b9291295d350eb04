"""Writers for reports, chart data and incrementally updated tables."""
