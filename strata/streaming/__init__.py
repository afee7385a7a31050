"""Structured Streaming runners used by the bronze, silver and gold jobs."""
