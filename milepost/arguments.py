"""Argument validation, so that jobs fail fast before reading any data."""

from __future__ import annotations


def require_integer(name: str, value: object, minimum: int | None = None) -> None:
    """Raise `ValueError` unless the value is an integer of at least `minimum`."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be a whole number, not {value!r}")
    if minimum is not None and value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, not {value}")
