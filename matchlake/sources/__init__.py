"""Schemas, readers and writers for the raw, silver and gold layers."""
