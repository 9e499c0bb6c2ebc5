"""Writers for catalog tables, CSV exports and incrementally updated tables."""
