"""Deterministic sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.ordering import with_row_numbers
from skyloom.parameters import validate_count

# The first 12 hex digits of the key hash, scaled to [0, 1).
_HASH_FRACTION = "bigint(conv(left(_ticket, 12), 16, 10)) / pow(16, 12)"


def sample_exact(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Sample ``n`` distinct keys (or all, if there are fewer), returning one row each with a 1-based ``draw_no``.

    Selects the keys with the lowest MD5 hash of ``<seed>:<key>``, so the sample does not depend on
    row order, partitioning or duplicate rows. The hashes are uniformly distributed, which lets
    the scan filter down to slightly more than ``n`` rows before the shuffle.
    """
    validate_count(n, "sample size")
    key_hash = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    hashed = df.withColumn("_ticket", key_hash)

    fraction = min(1.0, (1.2 * n + 100) / max(1, df.count()))
    while True:
        candidates = hashed.filter(F.expr(_HASH_FRACTION) < fraction).dropDuplicates(
            [key]
        )
        ranked = with_row_numbers(candidates, ["_ticket", key], "draw_no")
        num_candidates = ranked.count()
        if num_candidates >= n or fraction == 1.0:
            return ranked.filter(f"draw_no <= {n}").drop("_ticket")
        fraction = min(1.0, fraction * 2 * n / max(1, num_candidates))
