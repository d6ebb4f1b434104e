"""Fixtures shared by the tests (defined in support)."""

from support import spark

__all__ = ["spark"]
