"""Structured Streaming jobs that update warehouse tables as deliveries arrive."""
