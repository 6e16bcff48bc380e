"""Hash-based sampling that is deterministic across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_RESOLUTION = 2**48


def uniform(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in (0, 1), independent of partitioning."""
    return (
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_UNIFORM_RESOLUTION)) + 0.5
    ) / _UNIFORM_RESOLUTION


def drawn(key: Column | str, probability: float, seed: int) -> Column:
    """Return whether the key is included in a Bernoulli sample with the given probability."""
    return uniform(key, seed) < probability
