"""Structured Streaming jobs that keep the tables current as input lands."""
