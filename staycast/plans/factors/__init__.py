"""Identify resignation risk factors from employee records."""
