"""Ingestion, validation and analytics of team-game match data on Apache Spark."""
