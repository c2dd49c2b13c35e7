"""Structured Streaming jobs over the pharmacy fill feed."""
