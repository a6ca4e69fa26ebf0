"""Structured Streaming jobs over delivered post exports."""
