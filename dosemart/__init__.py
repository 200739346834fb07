"""Star-schema loads, quality gates and reports for a vaccination campaign, on Spark."""

__version__ = "0.1.0"
