"""SQL expressions for strict numeric parsing (null on invalid input) and deterministic random numbers."""

from __future__ import annotations

from collections.abc import Sequence

from coverline.functions.sql import literal

_DIGITS = "[0-9]{1,9}"
INTEGER_PATTERN = f"-?{_DIGITS}"
_PLAIN_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def extract_full_match(text: str, pattern: str, group: int = 0) -> str:
    """Return the text or a capture group if ``pattern`` matches the entire text, otherwise null."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    if group == 0:
        return f"IF({text} RLIKE {anchored_pattern}, {text}, NULL)"
    return f"get(regexp_extract_all({text}, {anchored_pattern}, {group}), 0)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on ``value - value`` being NaN in both cases."""
    return f"nanvl(({value}) - (({value}) - ({value})), NULL)"


def whole_number(text: str, signed: bool = True) -> str:
    """Parse an integer of up to nine digits, allowing a leading minus sign if ``signed``."""
    return f"try_cast({extract_full_match(text, INTEGER_PATTERN if signed else _DIGITS)} AS INT)"


def parse_plain_decimal(text: str) -> str:
    """Parse a number in betting market format: optional sign, digits and optional fractional part."""
    return f"try_cast({extract_full_match(text, _PLAIN_DECIMAL)} AS DOUBLE)"


def decimal_number(text: str) -> str:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    return finite_or_null(f"try_cast({extract_full_match(text, _DECIMAL)} AS DOUBLE)")


def uniform(keys: Sequence[str], seed: int) -> str:
    """Hash the keys and seed to a uniform value in [0, 1), so the result is deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({literal(seed)}, {', '.join(keys)}), 11) / {literal(2.0**53)})"
