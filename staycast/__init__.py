"""Staycast: predict, explain and report employee resignations with Apache Spark."""

__version__ = "0.1.0"
