"""Structured Streaming jobs. They use no watermarks, so late-arriving calls are never dropped."""
