"""Evaluate each scorer's resignation scores against observed outcomes."""
