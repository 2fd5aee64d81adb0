"""Batch jobs that compose operators, write tables and define when a run fails."""
