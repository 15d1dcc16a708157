"""String matching and parsing for plan names and SIM IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_extract, translate, when

# Unicode full-width forms map to printable ASCII at a fixed code point offset.
_FULL_WIDTH_OFFSET = 0xFEE0
_ASCII_CHARS = "".join(map(chr, range(ord("!"), ord("~") + 1)))
_FULL_WIDTH_CHARS = "".join(
    chr(ord(char) + _FULL_WIDTH_OFFSET) for char in _ASCII_CHARS
)


def contains_token(text: Column | str, token: str) -> Column:
    """Return whether ``token`` is a substring of ``text``, ignoring case and character width."""
    normalized_token = token.translate(str.maketrans(_FULL_WIDTH_CHARS, _ASCII_CHARS))
    escaped_token = "".join(f"\\x{{{ord(char):x}}}" for char in normalized_token)
    return translate(text, _FULL_WIDTH_CHARS, _ASCII_CHARS).rlike(
        f"(?iu){escaped_token}"
    )


def parse_sim_id(col_name: str) -> Column:
    """Parse a string column as a long; null unless it casts back to exactly the same string.

    ``'0123'`` and ``'123 '`` are not valid SIM IDs. Parsing the subscription side matches the same
    rows as casting every ping's ID to string, but keeps an integer join key on the much larger
    ping table.
    """
    sim_id = col(col_name).try_cast("long")
    return when(sim_id.cast("string") == col(col_name), sim_id)


def extract_first_number(text: Column | str) -> Column:
    """Extract the first ASCII digit sequence as a string without leading zeros; null if absent."""
    return nullif(regexp_extract(text, "0*([0-9]+)", 1), lit(""))
