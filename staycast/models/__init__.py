"""MLlib models, with explainability and persistence utilities."""
