"""Structured Streaming jobs: the continuous load, feed monitors and live totals."""
