"""Text expressions for query validation, name normalization and string formatting."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyloom.functions.expressions import ColumnOrName, as_column

# The allowed length of a query text, in code points.
MIN_QUERY_LENGTH = 1
MAX_QUERY_LENGTH = 50


def is_valid_query_text(
    text: ColumnOrName, min_len: int = MIN_QUERY_LENGTH, max_len: int = MAX_QUERY_LENGTH
) -> Column:
    """Return whether the text length is within the inclusive bounds; false for null."""
    return F.isnotnull(text) & F.length(text).between(min_len, max_len)


def _normalize_and_lowercase(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            text and unicodedata.normalize("NFC", text).lower()
            for text in texts.to_pylist()
        ],
        pa.string(),
    )


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize to NFC, lowercase, and collapse and trim whitespace. Accents and punctuation are preserved."""
    # Spark has no built-in for Unicode normalization.
    lowercased = F.arrow_udf(_normalize_and_lowercase, "string")(name)
    return F.trim(F.regexp_replace(lowercased, r"[ \t\r\n]+", " "))


def format_record_line(template: str, *values: ColumnOrName) -> Column:
    """Fill each ``{}`` placeholder with a value. A null value makes the line null instead of rendering as 'null'."""
    prefix, *literals = template.split("{}")
    if len(literals) != len(values):
        raise ValueError(
            f"{template!r} takes {len(literals)} values, got {len(values)}"
        )
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals):
        parts += [as_column(value).cast("string"), F.lit(literal)]
    return F.concat(*parts)
