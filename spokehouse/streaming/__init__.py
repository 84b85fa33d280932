"""Structured Streaming jobs over order headers, order lines and card uses."""
