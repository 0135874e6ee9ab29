"""Deterministic random values derived from a seed, a salt and a row key.

Unlike ``rand``, these do not depend on row order or partitioning, so a task retried after an
executor failure produces the same values. Different salts produce independent random streams.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def ticket(key: Column, seed: int, salt: str) -> Column:
    """Hash the key to a uniform bigint. The hash is bijective on bigint keys, so none collide."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return (
        shiftrightunsigned(ticket(key, seed, salt), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )


def random_integer(bound: Column | int, key: Column, seed: int, salt: str) -> Column:
    """Return a uniformly distributed bigint in [0, ``bound``)."""
    return pmod(ticket(key, seed, salt), lit(bound))
