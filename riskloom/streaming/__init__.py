"""Structured Streaming jobs that update tables incrementally. No watermark is set, so late data is never dropped."""
