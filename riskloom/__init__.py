"""Transaction-risk analytics on Spark: clean, profile, model, explain and monitor payment fraud."""

__version__ = "0.1.0"
