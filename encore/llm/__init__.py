"""Operators for preparing text, vectors and web archives for model training."""
