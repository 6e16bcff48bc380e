"""Column expressions for comparing proportions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_difference(
    count: str, total: str, other_count: str, other_total: str
) -> Column:
    """Compute ``count / total - other_count / other_total``, treating 0 / 0 as 0.

    The numerator uses exact integer arithmetic, so equal differences compare equal and rankings
    are decided by their own tiebreaker rather than by floating-point error.
    """
    denominator = F.greatest(total, F.lit(1)).cast("decimal(19)")
    other_denominator = F.greatest(other_total, F.lit(1)).cast("decimal(19)")
    numerator = F.col(count) * other_denominator - F.col(other_count) * denominator
    return numerator.cast("double") / (denominator * other_denominator).cast("double")
