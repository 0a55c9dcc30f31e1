"""Structured Streaming jobs. Each resumes from its checkpoint and handles retries idempotently."""
