"""Incremental history maintenance with Structured Streaming."""

__all__ = []
