"""Parse day.month.year dates and extract calendar fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, expr, trunc, weekday

# Years outside this range are typos. It is also the range that nanosecond timestamps can represent.
FIRST_YEAR = 1678
LAST_YEAR = 2261


def parse_date(column: str) -> Column:
    """Parse a day.month.year string, returning null unless the entire string is a valid date."""
    quoted_col = f"`{column}`"
    day = f"substring_index({quoted_col}, '.', 1)"
    year = f"substring_index({quoted_col}, '.', -1)"
    month = f"substring_index(substring_index({quoted_col}, '.', 2), '.', -1)"
    well_formed = quoted_col + r" RLIKE r'\A[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z'"
    date = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"
    return expr(
        f"IF({well_formed} AND {year} >= '{FIRST_YEAR}' AND {year} <= '{LAST_YEAR}', {date}, NULL)"
    )


def date_parts(column: str) -> dict[str, Column]:
    """Return year, month, day and day-of-week (Monday is 0) expressions, keyed by output column name."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "day": dayofmonth,
        "dayofweek": weekday,
    }
    return {f"{column}_{name}": extract(column) for name, extract in extractors.items()}


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")
