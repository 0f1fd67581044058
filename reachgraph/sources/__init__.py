"""Readers and writers: stored tables, topic records and event files."""
