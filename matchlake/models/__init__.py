"""Rating, prediction and clustering models trained on the silver tables.

Each training run writes to a new directory; saved models and quality reports are never overwritten.
"""
