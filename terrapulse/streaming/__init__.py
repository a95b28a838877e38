"""Structured Streaming jobs: restartable ingestion of landed deliveries and
stateful weekly and daily roll-ups of fire activity."""
