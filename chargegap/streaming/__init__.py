"""Structured Streaming jobs."""

from .refresh import refresh_on_arrival

__all__ = ["refresh_on_arrival"]
