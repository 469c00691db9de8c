"""Structured Streaming jobs over the live lines. Each resumes from its checkpoint."""
