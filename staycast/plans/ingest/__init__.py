"""Ingest yearly records and keep the stored panel up to date."""
