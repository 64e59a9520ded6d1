"""Structured Streaming jobs. None sets a watermark, so late-arriving rows are never dropped."""
