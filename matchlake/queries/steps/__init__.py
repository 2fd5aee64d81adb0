"""Individual steps of the main jobs, for debugging where a row was dropped or changed.

These queries call the same operators as the jobs and return an intermediate result.
"""
