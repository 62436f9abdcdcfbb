"""Numeric expressions that return null for undefined results, rather than NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, try_divide


def observed(column: str) -> Column:
    """Cast a column to double and replace NaN with null, since Spark counts, sums and sorts NaN as a value."""
    return expr(f"nanvl(double(`{column}`), double(null))")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def predicted_class(prob_col: str = "prob") -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0."""
    return (col(prob_col) > 0.5).cast("int")


def is_non_constant(column: str) -> Column:
    """Aggregate: check for at least two distinct values. Variance is unreliable here due to floating-point error."""
    return F.min(column) < F.max(column)


def abs_correlation(x_col: str, y_col: str) -> Column:
    """Aggregate: compute the absolute Pearson correlation, to 9 decimals, over rows where both columns are non-null.

    Returns null if either column is constant on those rows, a case in which the built-in ``corr`` fails.
    """
    x = f"IF(`{y_col}` IS NULL, NULL, `{x_col}`)"
    y = f"IF(`{x_col}` IS NULL, NULL, `{y_col}`)"
    correlation = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    return expr(
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}), round(abs({correlation}), 9), NULL)"
    )
