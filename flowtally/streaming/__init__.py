"""Structured Streaming jobs over a landing area of delivered log lines."""
