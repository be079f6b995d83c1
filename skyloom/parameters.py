"""Job parameter validation, run before a job reads or writes anything."""

from __future__ import annotations

import math
from numbers import Integral, Real


def validate_number(value: object, name: str) -> None:
    """Raise ``ValueError`` unless ``value`` is a real number; booleans, numeric strings and NaN are rejected."""
    if isinstance(value, bool) or not isinstance(value, Real) or math.isnan(value):
        raise ValueError(f"{name} must be a number, got {value!r}")


def validate_fraction(value: object, name: str) -> None:
    """Raise ``ValueError`` unless ``value`` is a number in the range (0, 1]."""
    validate_number(value, name)
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, got {value!r}")


def validate_count(value: object, name: str, minimum: int = 0) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ValueError(
            f"{name} must be an integer of at least {minimum}, got {value!r}"
        )
