"""Arithmetic that returns null instead of NaN, infinity or an error. String arguments are column names or SQL."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-9


def finite_or_null(value: str) -> Column:
    """Return the value, or null if it is NaN or infinite. Multiplying either by zero yields NaN."""
    return F.expr(f"nanvl({value} + 0D * ({value}), NULL)")


def all_finite(col_names: Iterable[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    checks = " AND ".join(f"abs({name}) < double('Infinity')" for name in col_names)
    return F.expr(f"coalesce({checks}, false)")


def divide_if_positive(dividend: str, divisor: str) -> Column:
    """Return ``dividend / divisor`` if the divisor is positive, otherwise null."""
    return F.expr(f"if({divisor} > 0, try_divide({dividend}, {divisor}), NULL)")


def log_ratio(numerator: str, denominator: str) -> Column:
    """Return ``ln(numerator / denominator)`` if it is finite, otherwise null."""
    return F.ln(finite_or_null(f"try_divide({numerator}, {denominator})"))


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation aggregate, or null for a constant input, where ``corr`` raises in ANSI mode."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def approximate_quantiles(value: Column, **probabilities: float) -> list[Column]:
    """Return the named quantile aggregates from one mergeable sketch, each within 0.05% of its true rank."""
    quantiles = F.percentile_approx(value, list(probabilities.values()), 2000)
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def differs_sql(left: str, right: str) -> str:
    """Build a SQL predicate that is true if exactly one value is null or they differ beyond floating-point tolerance."""
    return (
        f"coalesce(abs({left} - {right}) > {RELATIVE_TOLERANCE} * greatest(1D, abs({left}), abs({right})),"
        f" ({left} IS NULL) != ({right} IS NULL))"
    )


def differs(left: str, right: str) -> Column:
    """Return the ``differs_sql`` predicate as a Column."""
    return F.expr(differs_sql(left, right))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )


def matching_names_csv(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )
