"""Structured Streaming jobs over the price feed and the raw export."""
