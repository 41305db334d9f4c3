"""Text models: keyword rules, supervised classifiers and user-supplied models."""
