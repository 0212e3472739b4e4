"""Readers and writers: tables, topics, change feeds, text lines and sinks."""
