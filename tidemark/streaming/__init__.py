"""Structured Streaming jobs: running counts, leaderboards and promotions."""
