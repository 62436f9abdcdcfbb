"""Jobs that split, impute, encode and scale cases. All transformers are fitted on the training set only."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, array_remove, lit, when

from riskward.functions.numbers import observed
from riskward.kernels.points import NO_SLOT
from riskward.models.tuning import FOREST_FOLDS, KNN_FOLDS, LOGISTIC_FOLDS
from riskward.operators.categorical_imputation import CategoryImputer
from riskward.operators.categories import CategoryDictionary
from riskward.operators.cohort import clean_cohort
from riskward.operators.columns import name_features
from riskward.operators.joins import union_all
from riskward.operators.numeric_imputation import (
    ChainedImputer,
    apply_fills,
    compute_knn_fills,
)
from riskward.operators.preparation import (
    FeaturePreprocessor,
    feature_columns,
    holdout_part,
    one_hot,
    training_part,
)
from riskward.operators.sampling import (
    TEST_SHARE,
    fold_of,
    split_by_class,
    with_class_turns,
)
from riskward.operators.scaling import Scaler, melt_numeric
from riskward.schema import CASE_ID, LABEL, SPLIT
from riskward.sources.resuming import COHORT_TABLES, resumable
from riskward.sources.tables import read_cohorts, read_table
from riskward.sources.workspace import Workspace

# String columns of the line list to label-encode.
CODED_COLUMNS = (
    "sex",
    "symptoms",
    "chronic_disease",
    "travel_history_location",
    "admin1",
    "exposure",
    "sequence_available",
)


def _write_splits(workspace: Workspace, cases: DataFrame) -> DataFrame:
    return union_all(
        workspace.write_all(
            train=training_part(cases), test=holdout_part(cases)
        ).values()
    )


@resumable("case_reports")
def label_encode_categoricals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the line list's categorical columns as integers. Writes the ``dictionary`` needed to decode them."""
    reports = read_table(spark, data_dir, "case_reports")
    dictionary = CategoryDictionary.fit(reports, CODED_COLUMNS)
    Workspace.open(spark, output_dir).write("dictionary", dictionary.table(spark))
    return dictionary.encode(reports).select(
        CASE_ID, *(f"{name}_code" for name in CODED_COLUMNS)
    )


@resumable("case_reports")
def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: Fraction = TEST_SHARE,
) -> DataFrame:
    """Randomly split the cohort, stratified by label, holding out 20% by default. Writes ``train`` and ``test``."""
    cohort = split_by_class(
        clean_cohort(read_table(spark, data_dir, "case_reports")), test_share
    )
    return _write_splits(Workspace.open(spark, output_dir), cohort).select(
        CASE_ID, LABEL, SPLIT
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training cases to stratified cross-validation folds for the three hyperparameter searches."""
    cases = with_class_turns(
        read_table(spark, data_dir, "training_cases").select(CASE_ID, LABEL)
    )
    fold_exprs = [
        fold_of(num_folds).alias(f"fold_{num_folds}")
        for num_folds in (LOGISTIC_FOLDS, KNN_FOLDS, FOREST_FOLDS)
    ]
    return cases.select(CASE_ID, LABEL, *fold_exprs)


def _fit_category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None
):
    cases = read_cohorts(spark, data_dir)
    dictionary = CategoryDictionary.fit(training_part(cases), feature_columns(cases)[0])
    dictionary.save(Workspace.open(spark, output_dir))
    return cases, dictionary


@resumable(*COHORT_TABLES)
def impute_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing categorical values with the training set's mode. Saves the modes in ``categories.json``."""
    cases, dictionary = _fit_category_dictionary(spark, data_dir, output_dir)
    return dictionary.fill_gaps(cases).select(SPLIT, CASE_ID, *dictionary.columns)


@resumable(*COHORT_TABLES)
def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each case's active one-hot indices. Saves each column's categories in ``categories.json``."""
    cases, dictionary = _fit_category_dictionary(spark, data_dir, output_dir)
    width = lit(
        sum(categories.size for categories in dictionary.columns.values())
    ).alias("width")
    active_slots = array_remove("slots", NO_SLOT).alias("active_slots")
    return one_hot(cases, dictionary).select(SPLIT, CASE_ID, width, active_slots)


def impute_categorical_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the training set's categorical columns by predicting each from the others until convergence."""
    cases = read_table(spark, data_dir, "training_cases")
    categorical_cols, _ = feature_columns(cases)
    return CategoryImputer.fit_transform(
        cases.select(CASE_ID, *categorical_cols), categorical_cols
    )[1]


@resumable(*COHORT_TABLES)
def impute_numeric_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values with the mean of the five nearest training cases, in a single pass.

    Writes the imputed values as ``fills``, and the imputed cases as ``train`` and ``test``.
    """
    workspace = Workspace.open(spark, output_dir)
    cases = read_cohorts(spark, data_dir)
    _, numeric_cols = feature_columns(cases)
    fill_values = workspace.write(
        "fills", lambda: compute_knn_fills(cases, numeric_cols)
    )
    _write_splits(workspace, apply_fills(cases, fill_values, numeric_cols))
    return fill_values


def impute_numeric_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed numeric values after up to 100 rounds of feature-by-feature KNN imputation."""
    cases = read_cohorts(spark, data_dir)
    _, numeric_cols = feature_columns(cases)
    missing_features = array_compact(
        array(*(when(observed(name).isNull(), name) for name in numeric_cols))
    )
    imputer, imputed = ChainedImputer.fit_transform(
        cases.withColumn("gaps", missing_features), numeric_cols
    )
    melted = melt_numeric(
        imputed.filter("size(gaps) > 0"), numeric_cols, [SPLIT, CASE_ID, "gaps"]
    )
    fill_values = (
        name_features(melted, numeric_cols)
        .filter("array_contains(gaps, feature) AND value IS NOT NULL")
        .drop("gaps")
    )
    return fill_values.withColumn("rounds", lit(imputer.rounds))


@resumable(*COHORT_TABLES)
def standardize_numerics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Centre and scale the numeric features. Saves the means and standard deviations in ``scaling.json``."""
    cases = read_cohorts(spark, data_dir)
    scaler = Scaler.fit(training_part(cases), feature_columns(cases)[1])
    scaler.save(Workspace.open(spark, output_dir))
    return cases.withColumns(scaler.scaled()).select(SPLIT, CASE_ID, *scaler.columns)


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feature vector index to its name, for interpreting weights and importances."""
    return FeaturePreprocessor.fit(
        read_table(spark, data_dir, "training_cases")
    ).slot_names(spark)


@resumable(*COHORT_TABLES)
def prepare_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a dense feature vector for every case.

    Saves the fitted preprocessor as ``preparation``, then reloads it to write the ``train`` and ``test`` matrices.
    """
    workspace = Workspace.open(spark, output_dir)
    cases = read_cohorts(spark, data_dir)
    preprocessor = FeaturePreprocessor.load(
        workspace.stage(
            "preparation",
            lambda stage_dir: FeaturePreprocessor.fit(cases).save(stage_dir),
        )
    )
    vectors = preprocessor.transform(cases)
    train, test = (
        preprocessor.densify(select_split(vectors))
        for select_split in (training_part, holdout_part)
    )
    return union_all(workspace.write_all(train=train, test=test).values())
