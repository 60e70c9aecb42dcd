"""Incremental maintenance with Structured Streaming over the landing zone."""

__all__ = [
]
