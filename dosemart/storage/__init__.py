"""Storage for job output: the published warehouse and the shared scratch directory."""
