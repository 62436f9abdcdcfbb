"""Jobs that fit, tune and explain individual classifiers on the training and holdout sets.

A job returns an empty DataFrame if it cannot fit because a class is absent or has fewer cases than there are folds.
Saved models can be loaded from the output directory with ``RiskModel.load``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from riskward.models import explanation, tuning
from riskward.models.classifier import Classifier
from riskward.models.forest import MAX_BINS, ForestModel
from riskward.models.grouped_logistic import GroupedLogisticModel
from riskward.models.groves import ForestSettings
from riskward.models.knn import KnnModel
from riskward.models.logistic import DEFAULT_C, LogisticModel
from riskward.models.risk_model import PreparedCases, RiskModel
from riskward.operators.neighbors import NEIGHBORS
from riskward.operators.preparation import VECTOR_COLUMNS
from riskward.operators.sampling import with_class_turns
from riskward.runtime.parallel import run_in_parallel
from riskward.runtime.small import create_local_df
from riskward.schema import CASE_ID, SPLIT
from riskward.sources.resuming import COHORT_TABLES, resumable
from riskward.sources.tables import read_cohorts, read_table
from riskward.sources.workspace import Workspace

# Target recall for approximate nearest-neighbour search: the fraction of true neighbours to find.
APPROXIMATE_RECALL = 0.94

SCORES_SCHEMA = "split string, case_id bigint, label int, prediction int, prob double"


def _prepare_cohorts(spark: SparkSession, data_dir: str) -> PreparedCases:
    return PreparedCases.of(read_cohorts(spark, data_dir))


def _prepare_training_cohort(spark: SparkSession, data_dir: str) -> PreparedCases:
    return PreparedCases.of(read_table(spark, data_dir, "training_cases"))


def fit_and_score(
    workspace: Workspace, data_dir: str, fit_fn: Callable[..., Classifier]
) -> DataFrame:
    """Fit a model on the training set with ``fit_fn``, save it, and write ``scores`` for both cohorts."""
    spark = workspace.spark
    cases = _prepare_cohorts(workspace.spark, data_dir)
    if not cases.rarer_class:
        return create_local_df(spark, [], SCORES_SCHEMA)
    model = fit_fn(cases.training, cases.layout)
    _, scores = run_in_parallel(
        spark,
        lambda: RiskModel(cases.preparation, model).save(workspace),
        lambda: workspace.write("scores", model.score(cases.vectors)),
    )
    return scores


@resumable(*COHORT_TABLES)
def logistic_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c: float = DEFAULT_C,
) -> DataFrame:
    """Fit a logistic regression and score both cohorts. Saves the model and writes ``scores``."""
    return fit_and_score(
        Workspace.open(spark, output_dir), data_dir, partial(LogisticModel.fit, c=c)
    )


@resumable(*COHORT_TABLES)
def forest_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Fit a random forest (100 deep trees by default) and score both cohorts. Saves the model and writes ``scores``."""
    fit_fn = partial(ForestModel.fit, settings=forest, max_bins=max_bins)
    return fit_and_score(Workspace.open(spark, output_dir), data_dir, fit_fn)


@resumable(*COHORT_TABLES)
def knn_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    neighbors: int = NEIGHBORS,
) -> DataFrame:
    """Score both cohorts by the death rate among the nearest training cases (five by default). Writes ``scores``."""
    cases = _prepare_cohorts(spark, data_dir)
    return Workspace.open(spark, output_dir).write(
        "scores", KnnModel(cases.training, neighbors).score(cases.vectors)
    )


def approx_knn_predict(
    spark: SparkSession, data_dir: str, *, recall: float = APPROXIMATE_RECALL
) -> DataFrame:
    """Score the holdout cases using five approximate nearest training neighbours, at the target ``recall``."""
    cases = _prepare_cohorts(spark, data_dir)
    return KnnModel(cases.training, recall=recall).score(cases.holdout.drop(SPLIT))


def _find_similar_cases(spark: SparkSession, data_dir: str, recall: float) -> DataFrame:
    cases = _prepare_cohorts(spark, data_dir)
    return KnnModel(cases.training, recall=recall).neighbors(
        cases.holdout.select(CASE_ID, *VECTOR_COLUMNS)
    )


def _explode_neighbors(neighbors_df: DataFrame) -> DataFrame:
    return neighbors_df.select(
        CASE_ID, posexplode("neighbors").alias("place", "neighbor")
    ).selectExpr(
        CASE_ID,
        "place + 1 AS position",
        "neighbor.id AS neighbor_id",
        "int(neighbor.value) AS neighbor_label",
        "sqrt(neighbor.squared) AS distance",
    )


def nearest_training_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest training neighbours of each holdout case, with their labels."""
    return _explode_neighbors(_find_similar_cases(spark, data_dir, 1.0))


def approx_nearest_cases(
    spark: SparkSession, data_dir: str, *, recall: float = APPROXIMATE_RECALL
) -> DataFrame:
    """Return five approximate nearest training neighbours of each holdout case, at the target ``recall``."""
    sorted_neighbors = expr(
        "array_sort(neighbors, (a, b) -> int(sign(a.squared - b.squared)))"
    )
    neighbors_df = _find_similar_cases(spark, data_dir, recall).withColumn(
        "neighbors", sorted_neighbors
    )
    return _explode_neighbors(neighbors_df).drop("neighbor_label")


@resumable("training_cases")
def logistic_per_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression per region and score each holdout case with its region's model. Saves all models."""
    cases = PreparedCases.of(read_cohorts(spark, data_dir), keep=["admin1"])
    model = GroupedLogisticModel.fit(cases.training, cases.layout, "admin1")
    RiskModel(cases.preparation, model).save(Workspace.open(spark, output_dir))
    return model.score(
        cases.holdout.select(CASE_ID, "admin1", "label", *VECTOR_COLUMNS)
    )


@resumable("training_cases")
def logistic_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c: tuple[int, ...] = tuning.LOGISTIC_GRID,
) -> DataFrame:
    """Cross-validate the regularisation parameter ``c``. Saves the best model, refitted on the full training set."""
    cases = _prepare_training_cohort(spark, data_dir)
    scores = create_local_df(spark, [], tuning.LOGISTIC_SCORES)
    if cases.rarer_class >= tuning.LOGISTIC_FOLDS:
        search = tuning.tune_logistic(
            with_class_turns(cases.vectors, "label"), cases.layout, c
        )
        RiskModel(cases.preparation, search.refit()).save(
            Workspace.open(spark, output_dir)
        )
        scores = search.scores
    return scores.withColumn("c", col("c").cast("int"))


@resumable("training_cases")
def knn_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    neighbors: tuple[int, ...] = tuning.KNN_GRID,
) -> DataFrame:
    """Cross-validate the number of neighbours. Saves the best model, refitted on the full training set."""
    cases = _prepare_training_cohort(spark, data_dir)
    if cases.rarer_class < tuning.KNN_FOLDS:
        return create_local_df(spark, [], tuning.KNN_SCORES)
    search = tuning.tune_knn(with_class_turns(cases.vectors, "label"), neighbors)
    RiskModel(cases.preparation, search.refit()).save(Workspace.open(spark, output_dir))
    return search.scores


@resumable("training_cases")
def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trees: tuple[int, ...] = tuning.FOREST_TREES,
    max_depths: tuple[int, ...] = tuning.FOREST_DEPTHS,
) -> DataFrame:
    """Cross-validate the tree count and maximum depth. Saves the best model, refitted on the full training set."""
    cases = _prepare_training_cohort(spark, data_dir)
    scores = create_local_df(spark, [], tuning.FOREST_SCORES)
    if cases.rarer_class >= tuning.FOREST_FOLDS:
        grid = tuning.forest_grid(trees, max_depths)
        search = tuning.tune_forest(
            with_class_turns(cases.vectors, "label"), cases.layout, grid
        )
        RiskModel(cases.preparation, search.refit()).save(
            Workspace.open(spark, output_dir)
        )
        scores = search.scores
    return scores.drop("candidate", "bootstrap", "min_samples_split")


def forest_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ten forest configurations sampled from a wide hyperparameter space to guide a grid search."""
    cases = _prepare_training_cohort(spark, data_dir)
    scores = create_local_df(spark, [], tuning.FOREST_SCORES)
    if cases.rarer_class >= tuning.FOREST_FOLDS:
        vectors = with_class_turns(cases.vectors, "label")
        scores = tuning.tune_forest(
            vectors, cases.layout, tuning.draw_forests(), score_training=False
        ).scores
    return scores.drop("train_accuracy")


@resumable("training_cases")
def logistic_fit_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c: float = DEFAULT_C,
) -> DataFrame:
    """Return the signed logistic regression weights with feature names, ranked by magnitude. Saves the model."""
    cases = _prepare_training_cohort(spark, data_dir)
    if not cases.rarer_class:
        return create_local_df(
            spark,
            [],
            "slot int, name string, weight double, position int, in_top boolean",
        )
    model = LogisticModel.fit(cases.vectors, cases.layout, c)
    RiskModel(cases.preparation, model).save(Workspace.open(spark, output_dir))
    return explanation.ranked_weights(model, cases.slot_names)


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top 40 features by impurity-based importance."""
    cases = _prepare_training_cohort(spark, data_dir)
    if not cases.rarer_class:
        return create_local_df(
            spark,
            [],
            "position int, slot int, name string, importance double, importance_std double",
        )
    model = ForestModel.fit(cases.vectors, cases.layout)
    return explanation.most_important(
        explanation.impurity_importance(model, cases.slot_names)
    )


@resumable(*COHORT_TABLES)
def explain_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each classifier's top 40 features by permutation importance (drop in holdout balanced accuracy).

    Writes ``shuffle_importance`` for all features, and the top ``logistic_weights`` and ``forest_importance``.
    """
    cases = _prepare_cohorts(spark, data_dir)
    if not cases.rarer_class:
        schema = "position int, slot int, name string, baseline double, importance double, importance_std double"
        return create_local_df(spark, [], f"model string, {schema}")
    logistic, forest = run_in_parallel(
        spark,
        lambda: LogisticModel.fit(cases.training, cases.layout),
        lambda: ForestModel.fit(cases.training, cases.layout),
    )
    models = {"logistic": logistic, "knn": KnnModel(cases.training), "forest": forest}
    output_tables = Workspace.open(spark, output_dir).write_all(
        **explanation.importance_reports(models, cases.holdout, cases.preparation)
    )
    return explanation.most_important(output_tables["shuffle_importance"], ["model"])
