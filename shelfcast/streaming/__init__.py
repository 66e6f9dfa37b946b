"""Structured Streaming sources, aggregates and sinks for incremental table updates."""
