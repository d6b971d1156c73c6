"""Structured Streaming jobs that consume a feed of edits."""
