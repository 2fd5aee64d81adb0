"""Operators that prepare text and embeddings as training data. No other package depends on them."""
