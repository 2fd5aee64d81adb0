"""Column expressions: exact ratios, player metrics, UTC times and object names."""
