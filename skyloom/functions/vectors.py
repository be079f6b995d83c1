"""Column expressions for vectors stored as ``array<float>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyloom.functions.expressions import ColumnOrName, as_column

DIMENSION = 384


def is_valid_vector(vec: ColumnOrName = "vec", dim: int = DIMENSION) -> Column:
    """Return whether a vector has exactly ``dim`` finite elements. The result is never null."""
    # Both checks compile to plain loops, unlike a higher-order function. A null element makes
    # array_contains return null, and NaN sorts above infinity.
    is_finite = ~F.array_contains(vec, F.expr("float('-inf')")) & (
        F.array_max(vec) < F.expr("float('inf')")
    )
    return ((F.array_size(vec) == dim) & is_finite).eqNullSafe(True)


def vector_validation_status(vec: ColumnOrName = "vec", dim: int = DIMENSION) -> Column:
    """Return ``ok``, or the reason a vector is invalid."""
    return (
        F.when(is_valid_vector(vec, dim), "ok")
        .when(F.isnull(vec), "null_vector")
        .when(F.array_size(vec) != dim, "wrong_length")
        .when(F.exists(vec, F.isnull), "null_element")
        .otherwise("not_finite")
    )


def to_fixed_vector(vec: ColumnOrName, dim: int = DIMENSION) -> Column:
    """Cast a numeric array to ``dim`` 32-bit floats. Null passes through; any other invalid vector raises an error."""
    floats = as_column(vec).cast("array<float>")
    error = F.raise_error(f"expected a vector of {dim} finite numbers")
    return F.when(F.isnull(vec) | is_valid_vector(floats, dim), floats).otherwise(error)


def l2_norm(vec: ColumnOrName) -> Column:
    """Return a vector's Euclidean norm in double precision."""
    return F.sqrt(
        F.aggregate(
            as_column(vec).cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def l2_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance in double precision. Nulls propagate; a dimension mismatch raises an error."""
    differences = F.zip_with(
        left, right, lambda x, y: x.cast("double") - y.cast("double")
    )
    error = F.raise_error(
        "cannot measure the distance between vectors of different lengths"
    )
    return F.when(F.array_size(left) != F.array_size(right), error).otherwise(
        l2_norm(differences)
    )


def pack_entries(text: ColumnOrName, vec: ColumnOrName) -> Column:
    """Build the single-entry map ``{text: vec}``. Return null for a null text, since map keys cannot be null."""
    return F.when(F.isnotnull(text), F.create_map(text, vec))


def parse_entry(line: ColumnOrName) -> Column:
    """Parse the JSON line ``{"<text>":[<numbers>]}`` into a map; any other format raises an error.

    The parser limits key length, so the text is extracted and decoded as a value.
    """
    line = as_column(line)
    value_suffix = F.substring_index(line, ":", -1)
    key = F.substr(line, F.lit(2), F.length(line) - F.length(value_suffix) - 2)
    record = F.concat(F.lit('{"key":'), key, F.lit(',"value":'), value_suffix)
    options = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}
    return F.map_from_entries(
        F.array(F.from_json(record, "key string, value array<float>", options))
    )


def unpack_entries(entries: ColumnOrName) -> Column:
    """Explode a map into one row of ``text`` and ``vec`` per entry."""
    return F.explode(entries).alias("text", "vec")
