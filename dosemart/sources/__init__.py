"""Readers for the input tables, delimited extracts and landed search responses."""
