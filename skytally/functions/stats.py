"""Aggregates over the stored scale-1 decimals, and a least-squares fit computed in a single aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Rounding-error threshold for a feature's standard deviation and its variance fraction not explained by the other.
_EPSILON = 1e-12


def exact_sum(measure: str) -> Column:
    """Sum a scale-1 decimal column. Precision 8 is the widest input that Spark still sums as unscaled longs."""
    return F.sum(F.col(measure).cast("decimal(8,1)"))


def safe_mean(total: Column | str, count: Column | str) -> Column:
    """Return `total / count` as a double, or null if the count is zero."""
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(total.cast("double"), count)


def exact_mean(measure: str) -> Column:
    """Return the mean of a scale-1 decimal in full double precision. Spark's `avg` would round it to five places."""
    return safe_mean(exact_sum(measure), F.count(measure))


def rounded_mean(measure: str) -> Column:
    """Return the exact mean rounded once to two decimal places, half away from zero, using integer arithmetic."""
    count = F.nullif(F.count(measure), F.lit(0))
    total = F.sum(_to_tenths(measure))
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    return _from_hundredths(
        F.call_function("div", total * 20 + rounding_offset, count * 2)
    )


def exact_std_dev(measure: str) -> Column:
    """Compute the sample standard deviation from exact sums, so the result does not depend on row order."""
    numerator, denominator = _variance_in_tenths(measure)
    return F.sqrt(numerator.cast("double") / denominator.cast("double")) / 10


def rounded_std_dev(measure: str) -> Column:
    """Return the exact sample standard deviation rounded once to two places, or null for fewer than two values.

    The floating-point square root only selects the two rounding candidates. Comparing exact squares picks the nearer.
    """
    numerator, denominator = _variance_in_tenths(measure)
    lower = F.floor(exact_std_dev(measure) * 100)
    should_round_up = numerator * 400 >= denominator * (
        (lower * 2 + 1) * (lower * 2 + 1)
    )
    return _from_hundredths(lower + should_round_up.cast("long"))


def least_squares(y: Column, x1: Column, x2: Column) -> Column:
    """Return an aggregate that fits `y = a + b * x1 + c * x2`, as a struct `(a, b, c, rms_error)`.

    The result is null if there is no unique solution. Only partially aggregated moments are shuffled, never the rows.
    """
    var_x1 = F.var_pop(x1)
    var_x2 = F.var_pop(x2)
    cov_x1_x2 = F.covar_pop(x1, x2)
    cov_y_x1 = F.covar_pop(y, x1)
    cov_y_x2 = F.covar_pop(y, x2)
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    b = F.try_divide(cov_y_x1 * var_x2 - cov_y_x2 * cov_x1_x2, determinant)
    c = F.try_divide(cov_y_x2 * var_x1 - cov_y_x1 * cov_x1_x2, determinant)
    a = F.avg(y) - b * F.avg(x1) - c * F.avg(x2)
    mse = F.greatest(F.var_pop(y) - b * cov_y_x1 - c * cov_y_x2, F.lit(0.0))
    has_unique_fit = (F.least(var_x1, var_x2) > _EPSILON**2) & (
        determinant > var_x1 * var_x2 * _EPSILON
    )
    return F.when(
        has_unique_fit,
        F.struct(
            a.alias("a"), b.alias("b"), c.alias("c"), F.sqrt(mse).alias("rms_error")
        ),
    )


def in_sample(value: Column | str, fraction: Column | float, seed: int = 0) -> Column:
    """Return true for about `fraction` of all values. Hash-based, so it is stable across partitioning and retries."""
    return F.xxhash64(F.lit(seed), value) / 2.0**64 + 0.5 <= fraction


def _variance_in_tenths(measure: str) -> tuple[Column, Column]:
    """Return the sample variance as an exact numerator and denominator."""
    tenths = _to_tenths(measure)
    count = F.when(F.count(measure) > 1, F.count(measure)).cast(_INTEGER_DECIMAL_TYPE)
    total = F.sum(tenths).cast(_INTEGER_DECIMAL_TYPE)
    sum_squares = F.sum(tenths * tenths).cast(_INTEGER_DECIMAL_TYPE)
    return count * sum_squares - total * total, count * (count - 1)


def _to_tenths(measure: str) -> Column:
    return (F.col(measure) * 10).cast("long")


def _from_hundredths(hundredths: Column) -> Column:
    return (hundredths.cast("decimal(8,0)") / 100).cast("decimal(6,2)")
