"""Structured Streaming: the request topic, the streaming scorer and status answers."""
