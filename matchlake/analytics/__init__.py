"""Reports on champions, players and data quality."""
