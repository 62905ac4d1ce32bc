"""Message log decoding and the Structured Streaming consumer."""
