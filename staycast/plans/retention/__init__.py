"""Retention reports for HR: at-risk employees, priorities and action effectiveness."""
