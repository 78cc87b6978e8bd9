"""Encoders, classifiers and deployed tree models, with utilities for validation, persistence and explainability."""
