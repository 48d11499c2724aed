"""Scalar expressions for casts, timestamps, keys, CSV fields and JSON."""
