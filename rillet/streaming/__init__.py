"""Structured Streaming forms of the jobs: sources, stateful operators, sinks."""
