"""Reporting jobs for the vaccination campaign and hospital bed occupancy."""
