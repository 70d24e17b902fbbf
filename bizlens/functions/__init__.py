"""Scalar column expressions: exact money arithmetic, text cleaning and parsing."""
