"""Structured Streaming jobs over the comment stream and the message-bus feeds."""
