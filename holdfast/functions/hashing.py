"""Deterministic hash-based sampling, so retried tasks produce the same results."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, shiftrightunsigned, xxhash64

UNIFORM_HASH_RANGE = 2**63
_DIGEST_DIGITS = 15


def is_held_out(key: Column, test_share: float, seed: int) -> Column:
    """Return whether ``key`` belongs to the test split.

    The split uses only the MD5 of 'split:<seed>:<key>', so other systems can reproduce it.
    """
    if not 0 < test_share < 1:
        raise ValueError(
            f"test_share must lie strictly between 0 and 1, not {test_share}"
        )
    threshold = math.ceil(Fraction(str(test_share)) * 16**_DIGEST_DIGITS)
    digest = md5(concat(lit(f"split:{seed}:"), key.cast("string")))
    return digest < f"{threshold:0{_DIGEST_DIGITS}x}"


def uniform_hash(key_cols: Sequence[Column], salt: str, seed: int) -> Column:
    """Hash ``key_cols`` into ``[0, UNIFORM_HASH_RANGE)``, independently for each salt and seed."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, 5) from (5, null).
    null_flags = [column.isNull() for column in key_cols]
    return shiftrightunsigned(
        xxhash64(lit(f"{salt}:{seed}"), *key_cols, *null_flags), 1
    )
