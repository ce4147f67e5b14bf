"""Structured Streaming jobs: the ticket processor, live metrics, state and alerts."""
