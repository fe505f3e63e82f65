"""Structured Streaming jobs over the purchase-event landing folder."""
