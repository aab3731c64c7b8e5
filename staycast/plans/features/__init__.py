"""Derive model features from the panel and the timesheets."""
