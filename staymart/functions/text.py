"""SQL expressions for parsing and matching free text."""

from __future__ import annotations

from collections.abc import Iterable

from staymart.functions import literal

# Matches the number in a ranking cell. The sign is captured only for decimals, so "-5" parses as 5.
CELL_NUMBER = r"[-+]?\d*\.\d+|\d+"

# Patterns that match an entire CSV field of each type, narrowest type first.
FIELD_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": r"[-+]?\d++",
    "double": r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?",
}
_INFINITY = r"[-+]?(?i:inf|infinity)"


def extract_first_number(text: str) -> str:
    """Extract the first number in ``text``, or null if there is none."""
    return f"try_cast(regexp_extract({text}, {literal(CELL_NUMBER)}, 0) AS double)"


def full_match(text: str, pattern: str) -> str:
    """Check whether ``pattern`` matches the entire text."""
    anchored = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def contains_any(text: str, words: Iterable[str]) -> str:
    """Check whether ``text`` contains at least one of ``words``."""
    return (
        "(" + " OR ".join(f"contains({text}, {literal(word)})" for word in words) + ")"
    )


def parse_field(field: str, data_type: str) -> str:
    """Parse a CSV field as ``data_type``; null if it is empty, NaN or malformed."""
    if data_type == "string":
        return f"nullif({field}, '')"
    if data_type == "boolean":
        return f"CASE lower({field}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type == "double":
        # A plain cast would also accept Java literals such as "3f".
        is_valid = full_match(
            field, rf"\s*+(?:{FIELD_PATTERNS['double']}|{_INFINITY})\s*+"
        )
        return f"IF({is_valid}, try_cast({field} AS double), NULL)"
    return f"try_cast({field} AS {data_type})"


def normalize_name(name: str) -> str:
    """Normalize a name to match a database collation that ignores case and trailing spaces."""
    return f"lower(rtrim({name}))"
