"""Deterministic hash-based sampling that depends only on a row's key.

A seed is not enough to make `randomSplit` or `sample` reproducible: their results depend on the
file layout and can change on task retries. Here a row's uniform value `u` is the first 32 bits
of the MD5 of "salt:seed:key" divided by 2^32. Each use has its own salt, which makes splits, folds
and samples independent of each other.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, md5, when

from tabreg.functions import sql_text

SEED = 42

_HASH_RANGE = 2**32
# The Poisson(1) tail probability above this count is below the resolution of a 32-bit hash.
_MAX_POISSON = 12


def in_hash_sample(
    key: Sequence[str], fraction: float, salt: str, seed: int = SEED
) -> Column:
    """Check whether the row's uniform value is below `fraction`.

    Compares hex strings to avoid parsing the hash.
    """
    threshold = math.ceil(fraction * _HASH_RANGE)
    if not 0 < threshold < _HASH_RANGE:
        return lit(threshold > 0)
    key_parts = [col(sql_text.name(column)).cast("string") for column in key]
    return md5(concat_ws(":", lit(f"{salt}:{seed}"), *key_parts)) < f"{threshold:08x}"


def choose_by_hash(
    key: Sequence[str],
    choices: Sequence,
    bounds: Sequence[float],
    salt: str,
    seed: int = SEED,
) -> Column:
    """Return the first choice whose upper bound exceeds the row's uniform value.

    The last choice is the default and has no bound.
    """
    result = lit(choices[-1])
    for choice, bound in reversed(list(zip(choices[:-1], bounds, strict=True))):
        result = when(in_hash_sample(key, bound, salt, seed), lit(choice)).otherwise(
            result
        )
    return result


def poisson_weight(row_hash: Column) -> Column:
    """Derive a row's Poisson(1) bootstrap weight from its hash."""
    low_bits = row_hash.bitwiseAND(_HASH_RANGE - 1)
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON))
    weight = lit(_MAX_POISSON)
    for count, cumulative_prob in reversed(list(enumerate(cdf))):
        weight = when(low_bits < int(cumulative_prob * _HASH_RANGE), count).otherwise(
            weight
        )
    return weight
