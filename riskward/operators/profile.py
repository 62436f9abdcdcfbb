"""Data profiling: missing values, cardinality, class balance and values not covered by the cleaning rules.

Each profile is one scan with partial aggregation, so only counts and sketches are shuffled.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    lit,
    when,
)

from riskward.functions.ages import AGE_BANDS, age_band
from riskward.functions.dates import parse_date
from riskward.functions.literals import sql_map, sql_text
from riskward.functions.numbers import safe_divide
from riskward.functions.outcomes import OUTCOME_SPELLINGS, recode
from riskward.operators.cohort import exclusion_conditions
from riskward.operators.columns import NUMERIC, column_kinds, melt, name_features
from riskward.runtime.small import create_local_df
from riskward.schema import CASE_ID, COORDINATES, DATES, DEMOGRAPHICS, LABEL

# Minimum number of non-missing values required to model a numeric or non-numeric column.
MIN_NUMERIC_VALUES = 200
MIN_OTHER_VALUES = 5_000
REQUIRED_COLUMNS = (LABEL, *DEMOGRAPHICS, *COORDINATES)

# Sketch sizes: a standard error of 0.8% in distinct counts, and frequencies to within 0.2% of the value count.
DISTINCT_SKETCH_BITS = 14
FREQUENT_ITEMS_TRACKED = 1_500


def missing_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``total``, ``present``, ``missing`` and ``missing_share`` for each column. NaN counts as missing."""
    value_exprs = {
        name: f"nanvl(`{name}`, null)" if dtype in ("double", "float") else f"`{name}`"
        for name, dtype in df.dtypes
        if name not in group_cols
    }
    count_entries = ", ".join(
        f"{sql_text(name)}, count({expr})" for name, expr in value_exprs.items()
    )
    wide_df = df.groupBy(*group_cols).agg(
        count("*").alias("total"), F.expr(f"map({count_entries}) AS counts")
    )
    long_df = wide_df.select(
        *group_cols, "total", explode("counts").alias("column_name", "present")
    )
    missing = col("total") - col("present")
    return long_df.select(
        *group_cols,
        "column_name",
        "total",
        "present",
        missing.alias("missing"),
        safe_divide(missing, "total").alias("missing_share"),
    )


def screen_sparse_columns(
    cases: DataFrame,
    group_cols: Sequence[str] = (),
    min_numeric: int = MIN_NUMERIC_VALUES,
    min_other: int = MIN_OTHER_VALUES,
    required_cols: Collection[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Return each column's ``kind`` and ``present`` count, flagged as ``kept`` if required or populated enough."""
    kinds = column_kinds(cases, exclude=[CASE_ID, *group_cols])
    counts_df = missing_counts(
        cases.select(*group_cols, *kinds), group_cols
    ).withColumn("kind", F.expr(f"{sql_map(kinds)}[column_name]"))
    min_count = when(col("kind") == NUMERIC, min_numeric).otherwise(min_other)
    should_keep = (col("present") >= min_count) | col("column_name").isin(
        *required_cols
    )
    return counts_df.select(
        *group_cols, "column_name", "kind", "present", should_keep.alias("kept")
    )


def filter_funnel(reports: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each group's reports by their first matching exclusion reason, or under ``cohort`` if none applies."""
    exclusions = exclusion_conditions()
    status = coalesce(
        *(when(condition, name) for name, condition in exclusions.items()),
        lit("cohort"),
    )
    count_exprs = [
        count_if(col("fate") == name).alias(name) for name in [*exclusions, "cohort"]
    ]
    return (
        reports.withColumn("fate", status)
        .groupBy(*group_cols)
        .agg(count("*").alias("reports"), *count_exprs)
    )


def _class_balance_aggregates(label_col: str) -> list:
    return [
        count("*").alias("cases"),
        F.sum(label_col).alias("deaths"),
        avg(label_col).alias("death_rate"),
    ]


def class_balance(
    cases: DataFrame, group_cols: Sequence[str] = (), label_col: str = LABEL
) -> DataFrame:
    """Compute ``cases``, ``deaths`` and ``death_rate`` for each group."""
    return cases.groupBy(*group_cols).agg(*_class_balance_aggregates(label_col))


def class_balance_rollup(
    cases: DataFrame, group_cols: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute class balance at each rollup ``level``: 0 overall, 1 by the first column, 2 by the first two, etc."""
    # Pre-aggregate to the finest grain so the rollup does not replicate every case once per level.
    level = (len(group_cols) - bit_count(grouping_id())).alias("level")
    totals = [F.sum(name).alias(name) for name in ("cases", "deaths")]
    rollup_df = (
        class_balance(cases, group_cols, label_col)
        .rollup(*group_cols)
        .agg(level, *totals)
        .filter("cases > 0")
    )
    return rollup_df.select(
        "level",
        *group_cols,
        "cases",
        "deaths",
        safe_divide("deaths", "cases").alias("death_rate"),
    )


def class_sizes(cases: DataFrame, label_col: str = LABEL) -> tuple[int, int]:
    """Return the survivor and death counts."""
    return tuple(
        cases.agg(*(count_if(col(label_col) == value) for value in (0, 1))).first()
    )


def find_unmapped_values(reports: DataFrame) -> DataFrame:
    """Return the outcomes, ages and dates the cleaning rules cannot resolve, with counts and the lowest case ID."""
    # Aggregate first so the rules run once per distinct value rather than once per report.
    columns = ["outcome", "age", *DATES.values()]
    counts_df = (
        melt(reports, columns, [CASE_ID], "string")
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(count("*").alias("reports"), F.min(CASE_ID).alias("first_case_id"))
    )
    distinct_values_df = name_features(counts_df, columns).withColumnRenamed(
        "feature", "column_name"
    )
    column = col("column_name")
    is_mapped = (
        when(column == "outcome", recode("value").isin(*OUTCOME_SPELLINGS))
        .when(column == "age", age_band("value").isin(*AGE_BANDS))
        .otherwise(parse_date("value").isNotNull())
    )
    # Reference the count to prevent predicate pushdown from moving the rules below the aggregation.
    return distinct_values_df.filter(when(col("reports") > 0, ~is_mapped))


def estimate_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``present`` values and estimate cardinality (``categories``) and mode (``common_value``) per text column."""
    placeholder_df = create_local_df(
        df.sparkSession, enumerate([None] * len(columns)), "feature int, value string"
    )
    values_df = (
        melt(df, columns, [], "string")
        .filter("value IS NOT NULL")
        .unionByName(placeholder_df)
    )
    # Hash the values because the HLL sketch skips empty strings. The top-k sketch may return nothing when
    # all of a column's values are rare, in which case any value is an acceptable estimate of the mode.
    hll_expr = f"hll_sketch_agg(IF(value IS NULL, NULL, xxhash64(value)), {DISTINCT_SKETCH_BITS})"
    mode_expr = f"get(approx_top_k(value, 1, {FREQUENT_ITEMS_TRACKED}) FILTER (WHERE value IS NOT NULL), 0).item"
    estimates_df = values_df.groupBy("feature").agg(
        count("value").alias("present"),
        F.expr(f"hll_sketch_estimate({hll_expr}) AS categories"),
        F.expr(f"coalesce({mode_expr}, min(value)) AS common_value"),
    )
    return name_features(estimates_df, columns).withColumnRenamed(
        "feature", "column_name"
    )
