"""Structured Streaming jobs that keep matches, feed totals and latest alerts current."""
