"""Structured Streaming jobs. Output is independent of batch boundaries, stops and restarts."""
