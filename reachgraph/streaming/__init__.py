"""Structured Streaming jobs over the event topic and event files."""
