"""Structured Streaming jobs that keep acquisition tables current as receipt lines arrive."""
