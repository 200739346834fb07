"""Data quality jobs that profile the source data and validate the tables built from it."""
