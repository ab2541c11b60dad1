"""Continuous versions of the jobs, on Structured Streaming with exactly-once sinks."""
