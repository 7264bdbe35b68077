"""Structured Streaming utilities: sources, event time, keyed state, idempotent sinks, log replay."""
