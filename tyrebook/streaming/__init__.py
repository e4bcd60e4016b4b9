"""Structured Streaming versions of the posting, settlement and dashboard jobs."""
