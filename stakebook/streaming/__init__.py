"""Structured Streaming jobs. Every job resumes from its checkpoint and never drops late data."""
