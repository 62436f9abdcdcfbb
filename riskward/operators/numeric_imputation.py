"""KNN imputation of missing numeric values, using the mean of the nearest training cases on unscaled features.

Null and NaN count as missing. Only training cases are donors, and features with no training values are left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    sort_array,
    try_element_at,
    when,
)

from riskward.functions.numbers import observed
from riskward.kernels.chaining import ImputationChain
from riskward.kernels.nearest import TIE_MARGIN
from riskward.kernels.points import to_list_array, to_matrix, with_columns
from riskward.operators.islands import TileComponents
from riskward.operators.joins import lookup_join, union_all
from riskward.operators.neighbors import NEIGHBORS, NeighborIndex, mean_neighbor_value
from riskward.operators.preparation import is_training, training_part
from riskward.operators.ranking import top_n_per_group
from riskward.operators.scaling import Scaler, ColumnStatistics
from riskward.operators.shared_rounds import ShardedRoundRunner
from riskward.runtime.cells import cogroup_by_cell
from riskward.runtime.parallel import cores, run_in_parallel
from riskward.runtime.scratch import IterativeCheckpointer, checkpoint
from riskward.runtime.small import create_local_df
from riskward.runtime.tasks import extend_schema, map_groups
from riskward.schema import CASE_ID, SPLIT, TEST, TRAIN
from riskward.sources.workspace import Workspace

# Maximum load (rows plus missing values) of a connected component that is imputed in a single task.
MAX_COMPONENT_LOAD = 1_048_576

# Minimum shard count and missing values per shard for sharding a single component. Less work is not worth the shuffles.
MIN_SHARDS = 4
LANE_GAPS = 25_000

_TILES_PER_DEVIATION = 8
_FIRST_REACH_IN_VARIANCES = 9.0
_RADIUS_HEADROOM = 2.0
_FILLS_SCHEMA = f"{SPLIT} string, {CASE_ID} bigint, feature string, value double"


def _get_non_empty_column_stats(
    cases: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStatistics]:
    scaler = Scaler.fit(training_part(cases), columns)
    return {
        name: statistics
        for name, statistics in scaler.columns.items()
        if statistics.present
    }


def _with_imputation_state(
    cases: DataFrame, features: dict[str, ColumnStatistics]
) -> DataFrame:
    """Add the training flag ``trains``, the raw ``observed`` features and their mean-imputed ``values``."""

    def to_double_array(columns) -> Column:
        return array(*columns).cast("array<double>")

    mean_imputed = (
        coalesce(observed(name), lit(statistics.mean))
        for name, statistics in features.items()
    )
    return cases.withColumns(
        {
            "trains": is_training(cases),
            "observed": to_double_array(map(observed, features)),
            "values": to_double_array(mean_imputed),
        }
    )


def _count_missing(state_df: DataFrame, num_features: int) -> tuple[int, list[int]]:
    """Return the training row count and the missing value count for each feature."""
    count_exprs = [
        f"count_if(observed[{feature}] IS NULL)" for feature in range(num_features)
    ]
    training_rows, *missing_counts = state_df.selectExpr(
        "count_if(trains)", *count_exprs
    ).first()
    return training_rows, missing_counts


def _predictor_vector_exprs(
    feature: int, num_features: int, source: str = "values"
) -> list[str]:
    """Return SQL expressions that build a vector from all features except ``feature``."""
    predictors = ", ".join(
        f"{source}[{i}]" for i in range(num_features) if i != feature
    )
    return [
        "CAST(array() AS array<int>) AS slots",
        f"CAST(array({predictors}) AS array<double>) AS numbers",
    ]


def _select_donors(
    state_df: DataFrame, feature: int, num_features: int, source: str = "values"
) -> DataFrame:
    donors = state_df.where(f"trains AND observed[{feature}] IS NOT NULL")
    return donors.selectExpr(
        f"{CASE_ID} AS id",
        f"values[{feature}] AS value",
        *_predictor_vector_exprs(feature, num_features, source),
    )


def _select_recipients(
    state_df: DataFrame, feature: int, num_features: int
) -> DataFrame:
    return state_df.where(f"observed[{feature}] IS NULL").selectExpr(
        "*", *_predictor_vector_exprs(feature, num_features)
    )


def compute_knn_fills(cases: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute in a single pass, returning ``split``, ``case_id``, ``feature`` and ``value`` for each missing value.

    Other missing values are mean-imputed when computing distances, so no imputed value depends on another.
    """
    spark = cases.sparkSession
    features = _get_non_empty_column_stats(cases, columns)
    state_df = checkpoint(
        _with_imputation_state(cases, features).select(
            SPLIT, CASE_ID, "trains", "observed", "values"
        )
    )
    training_rows, missing_counts = _count_missing(state_df, len(features))

    def impute_feature(feature: int, name: str) -> DataFrame:
        index = NeighborIndex.build(
            _select_donors(state_df, feature, len(missing_counts)),
            NEIGHBORS,
            training_rows,
        )
        neighbors_df = index.search(
            _select_recipients(state_df, feature, len(missing_counts)),
            missing_counts[feature],
        )
        return neighbors_df.select(
            SPLIT,
            CASE_ID,
            lit(name).alias("feature"),
            mean_neighbor_value().alias("value"),
        )

    searches = [
        partial(impute_feature, feature, name)
        for feature, name in enumerate(features)
        if missing_counts[feature]
    ]
    return union_all(
        run_in_parallel(spark, *searches) or [create_local_df(spark, [], _FILLS_SCHEMA)]
    )


def apply_fills(
    cases: DataFrame, fills_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace missing values with the imputed values from ``compute_knn_fills``."""
    case_fills_df = fills_df.groupBy(SPLIT, CASE_ID).agg(
        expr("map_from_entries(collect_list((feature, value))) AS _fills")
    )
    imputed_cols = {
        name: coalesce(observed(name), try_element_at("_fills", lit(name)))
        for name in columns
    }
    return (
        cases.join(case_fills_df, [SPLIT, CASE_ID], "left")
        .withColumns(imputed_cols)
        .select(*cases.columns)
    )


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop after ``max_rounds``, or once all training rows change by less than ``tolerance`` times the largest value."""

    max_rounds: int = 100
    tolerance: float = 1e-3

    def last_round(self, peaks: Sequence[float], largest_value: float) -> int | None:
        """Return the round to stop at given each round's maximum change, or None to continue."""
        stop_rounds = (
            n
            for n, max_delta in enumerate(peaks, 1)
            if max_delta < self.tolerance * largest_value or n >= self.max_rounds
        )
        return next(stop_rounds, None)


@dataclass(frozen=True)
class ChainedImputer:
    """Iteratively imputes each feature's missing values from the current values of the other features.

    The fitted state is the ``training`` cases and the number of ``rounds``. Other cases never affect a training
    case, so ``transform`` imputes exactly the values they would have received from ``fit_transform``.
    """

    training: DataFrame
    columns: Sequence[str]
    rounds: int

    @classmethod
    def fit_transform(
        cls,
        cases: DataFrame,
        columns: Sequence[str],
        rule: StoppingCriteria = StoppingCriteria(),
    ) -> tuple[ChainedImputer, DataFrame]:
        """Fit on the training cases and impute all cases in the same passes."""
        imputed_df, rounds = _impute_iteratively(cases, columns, rule, replaying=False)
        return (
            cls(training_part(cases).select(CASE_ID, *columns), columns, rounds),
            imputed_df,
        )

    def transform(self, cases: DataFrame) -> DataFrame:
        """Impute new cases by replaying the fitted rounds alongside the training cases in their components."""
        test_df = cases.withColumnRenamed(SPLIT, "_own_split").withColumn(
            SPLIT, lit(TEST)
        )
        combined_df = test_df.unionByName(
            self.training.withColumn(SPLIT, lit(TRAIN)), allowMissingColumns=True
        )
        imputed_df, _ = _impute_iteratively(
            combined_df,
            self.columns,
            StoppingCriteria(self.rounds, tolerance=0.0),
            replaying=True,
        )
        return (
            imputed_df.where(col(SPLIT) == TEST)
            .drop(SPLIT)
            .withColumnRenamed("_own_split", SPLIT)
        )

    def save(self, workspace: Workspace) -> None:
        workspace.write("donors", self.training)
        workspace.write_json(
            "imputer", {"columns": list(self.columns), "rounds": self.rounds}
        )

    @classmethod
    def load(cls, workspace: Workspace) -> ChainedImputer:
        return cls(workspace.read("donors"), **workspace.read_json("imputer"))


def _impute_iteratively(
    cases: DataFrame, columns: Sequence[str], rule: StoppingCriteria, replaying: bool
) -> tuple[DataFrame, int]:
    if not (features := _get_non_empty_column_stats(cases, columns)):
        return cases, 1
    keyed_df = _with_imputation_state(cases, features)
    # Duplicates get identical imputed values and only the first few can be donors, so join the rest back afterwards.
    deduped_df = top_n_per_group(
        keyed_df, ["trains", "observed"], [CASE_ID], NEIGHBORS, "copy"
    ).where("trains OR copy = 1")
    initial_df = checkpoint(
        deduped_df.select(CASE_ID, "copy", "trains", "observed", "values")
    )
    state_df, rounds = _RoundRunner(initial_df, list(features.values()), replaying).run(
        rule
    )

    lookup_df = state_df.where("copy = 1").select("trains", "observed", "values")
    imputed_df = lookup_join(
        keyed_df.drop("values"), lookup_df, ["trains", "observed"], CASE_ID
    )
    imputed_df = imputed_df.withColumns(
        {name: expr(f"values[{i}]") for i, name in enumerate(features)}
    )
    return imputed_df.select(*cases.columns), rounds


def impute_within_cells(
    cases: DataFrame, donors: DataFrame, rule: StoppingCriteria = StoppingCriteria()
) -> DataFrame:
    """Run chained imputation on the ``observed`` features of many small cohorts, adding ``values`` and ``rounds``.

    Each case is imputed from the ``donors`` in its ``cell``. The caller must bound the number of donors per cell.
    """

    def impute_cell(recipients: pa.Table, cell_donors: pa.Table) -> pa.Table:
        donor_values = to_matrix(cell_donors.sort_by(CASE_ID)["observed"])
        values = np.vstack([donor_values, to_matrix(recipients["observed"])])
        usable_cols = ~np.isnan(donor_values).all(axis=0)
        donor_values, missing_mask = donor_values[:, usable_cols], np.isnan(
            values[:, usable_cols]
        )
        mins, maxs = (agg_fn(donor_values, axis=0) for agg_fn in (np.nanmin, np.nanmax))
        initial_values = np.where(
            missing_mask,
            np.where(mins < maxs, np.nanmean(donor_values, axis=0), mins),
            values[:, usable_cols],
        )
        order = [
            i
            for i in np.isnan(donor_values).sum(axis=0).argsort(kind="stable")
            if mins[i] < maxs[i]
        ]
        chain = ImputationChain(
            initial_values,
            missing_mask,
            np.arange(len(values)) < len(donor_values),
            NEIGHBORS,
        )
        rounds = len(
            chain.run(
                order,
                rule.max_rounds,
                rule.tolerance * np.abs([mins, maxs]).max(initial=0),
            )
        )
        values[:, usable_cols] = chain.values
        recipient_values = values[len(donor_values) :]
        imputed = pa.FixedSizeListArray.from_arrays(
            pa.array(recipient_values.ravel(), from_pandas=True),
            recipient_values.shape[1],
        )
        return with_columns(
            recipients, values=imputed, rounds=np.full(len(recipient_values), rounds)
        )

    return cogroup_by_cell(
        cases,
        donors,
        impute_cell,
        extend_schema(cases.schema, "values array<double>, rounds int"),
    )


class _RoundRunner:
    """Runs the imputation rounds using one of three strategies that give identical results.

    The general strategy is ``_JoinRoundRunner``, which distributes a region of any size across the cluster. If the
    rows form connected components of bounded size, each component instead runs many rounds in one task, avoiding
    hundreds of shuffles. The runner then checks that no search could have reached another component; if one could,
    those components are merged and rerun. A single component with many missing values would use only one core, so it
    runs with ``ShardedRoundRunner``.
    """

    def __init__(
        self, start: DataFrame, features: Sequence[ColumnStatistics], replaying: bool
    ):
        """Set up the runner. When ``replaying``, only the imputed values of non-training rows are needed."""
        self.start, self.replaying = start, replaying
        self.training_rows, self.gaps = _count_missing(start, len(features))
        self.largest_value = max(statistics.largest for statistics in features)
        # Skip constant features, whose initial imputed values are already final.
        target_features = [
            i
            for i, statistics in enumerate(features)
            if self.gaps[i] and statistics.std
        ]
        self.order = sorted(target_features, key=lambda i: features[i].missing)

        fixed_features = [
            i
            for i, statistics in enumerate(features)
            if i not in target_features and statistics.std
        ]
        tile_width = (
            max((features[i].std for i in fixed_features), default=1.0)
            / _TILES_PER_DEVIATION
        )
        row_load = expr("1 + size(observed) - size(array_compact(observed))")
        self.islands = TileComponents.chart(
            start, [expr(f"values[{i}]") for i in fixed_features], tile_width, row_load
        )
        if self.islands:
            reach = _FIRST_REACH_IN_VARIANCES * sum(
                features[i].std ** 2 for i in target_features
            )
            self.islands = self.islands.merged(np.full(len(self.islands), reach))

    def run(self, rule: StoppingCriteria) -> tuple[DataFrame, int]:
        """Run until the stopping criteria are met, and return the final state and the number of rounds."""
        state_df = self.start
        history = []
        first_round_done = False
        num_shards = min(
            cores(state_df.sparkSession),
            sum(self.gaps[feature] for feature in self.order) // LANE_GAPS,
        )
        while self.islands and self.islands.heaviest_load() <= MAX_COMPONENT_LOAD:
            if len(self.islands) == 1 and num_shards >= MIN_SHARDS:
                return self._finish(
                    ShardedRoundRunner(
                        state_df, self.order, self.gaps, NEIGHBORS, num_shards
                    ),
                    history,
                    rule,
                )
            # Run the first round separately because it is the most likely to merge components.
            rounds_to_run = rule.max_rounds - len(history) if first_round_done else 1
            if result := self._advance_islands(state_df, rounds_to_run, rule):
                (updated_df, max_deltas), first_round_done = result, True
                last_round = rule.last_round(history + max_deltas, self.largest_value)
                if last_round == len(history) + len(max_deltas):
                    return updated_df, last_round
                if last_round is not None:
                    rule = replace(rule, max_rounds=last_round)
                elif not self.replaying:
                    # A replay skips components it does not need, so it must restart while components can still merge.
                    state_df = updated_df
                    history = history + max_deltas
        return self._finish(
            _JoinRoundRunner(state_df, self.order, self.training_rows, self.gaps),
            history,
            rule,
        )

    def _finish(
        self,
        rounds: ShardedRoundRunner | _JoinRoundRunner,
        history: list,
        rule: StoppingCriteria,
    ) -> tuple[DataFrame, int]:
        while (last_round := rule.last_round(history, self.largest_value)) is None:
            history.append(rounds.run_round())
        return rounds.state(), last_round

    def _advance_islands(
        self, state_df: DataFrame, rounds: int, rule: StoppingCriteria
    ) -> tuple[DataFrame, list[float]] | None:
        with_component_df = self.islands.place(state_df)
        schema = extend_schema(
            with_component_df.schema,
            "report struct<widest: double, peaks: array<double>>",
        )
        # A task can only detect global convergence when there is a single component.
        convergence_threshold = (
            rule.tolerance * self.largest_value * (len(self.islands) == 1)
        )
        impute_fn = partial(
            _impute_component, self.order, rounds, convergence_threshold, self.replaying
        )
        updated_df = checkpoint(
            map_groups(
                with_component_df, ["island"], len(self.islands), impute_fn, schema
            )
        )
        reports = sorted(
            updated_df.where("report IS NOT NULL")
            .select("island", "report.*")
            .collect()
        )
        _, max_radii, max_deltas = map(np.array, zip(*reports))

        if len(self.islands) > 1:
            clearances = self.islands.clearances()
            required_radii = max_radii + TIE_MARGIN
            # Merge a component with too few donors into its nearest neighbour; add headroom to the other radii.
            self.islands = self.islands.merged(
                np.where(
                    np.isinf(required_radii),
                    clearances,
                    _RADIUS_HEADROOM * required_radii,
                )
            )
            if (required_radii >= clearances).any():
                return None
        return updated_df.select(*state_df.columns), list(max_deltas.max(axis=0))


def _impute_component(
    order: Sequence[int],
    rounds: int,
    settled_below: float,
    replaying: bool,
    rows: pa.Table,
) -> pa.Table:
    """Run up to ``rounds`` imputation rounds on one component. Only the first output row has a ``report``."""
    rows = rows.sort_by(CASE_ID)
    values = to_matrix(rows["values"]).copy()
    missing_mask = np.isnan(to_matrix(rows["observed"]))
    chain = ImputationChain(values, missing_mask, rows["trains"].to_numpy(), NEIGHBORS)
    can_skip = replaying and not missing_mask[~chain.trains].any()
    max_deltas = chain.run(() if can_skip else order, rounds, settled_below)
    report = pa.array([{"widest": chain.widest, "peaks": max_deltas}])
    reports = pa.concat_arrays([report, pa.nulls(rows.num_rows - 1, report.type)])
    return with_columns(rows, values=to_list_array(chain.values), report=reports)


class _JoinRoundRunner:
    """Runs imputation rounds in which each feature is updated by a KNN join.

    Complete rows never change, so they are indexed once and never rewritten. Each incomplete row stores its search
    ``radii`` and its values ``before`` their latest update. Its search is repeated only if the row has changed
    since, or if a donor has moved into or out of its radius.
    """

    def __init__(
        self,
        state_df: DataFrame,
        order: Sequence[int],
        training_rows: int,
        missing_counts: Sequence[int],
    ):
        self.order = order
        self.training_rows = training_rows
        self.gaps = missing_counts
        self.width = len(missing_counts)
        has_missing = expr(
            " OR ".join(
                [*(f"observed[{feature}] IS NULL" for feature in order), "false"]
            )
        )
        self.complete = state_df.where(~has_missing)
        self.partitions = state_df.rdd.getNumPartitions()
        self.fixed_donors = {
            feature: self._index(self.complete, feature) for feature in order
        }
        self.moving = state_df.where(has_missing).selectExpr(
            "*", "values AS before", "values AS radii"
        )
        self.rounds = 0
        self.versions = IterativeCheckpointer()

    def state(self) -> DataFrame:
        return self.complete.unionByName(self.moving.select(*self.complete.columns))

    def run_round(self) -> float:
        """Update each feature once and return the maximum change in any training row."""
        for feature in self.order:
            self._visit(feature)
        self.rounds += 1
        delta_expr = "aggregate(zip_with(values, before, (new, old) -> abs(new - old)), 0D, (total, own) -> total + own)"
        return (
            self.moving.where("trains")
            .selectExpr(f"nvl(max({delta_expr}), 0D)")
            .first()[0]
        )

    def _index(self, rows: DataFrame, feature: int) -> NeighborIndex:
        return NeighborIndex.build(
            _select_donors(rows, feature, self.width), NEIGHBORS, self.training_rows
        )

    def _with_staleness(self, feature: int) -> DataFrame:
        """Return the rows missing ``feature``, flagged as ``stale`` if their neighbours may have changed."""
        row_changed = (
            " OR ".join(
                f"values[{i}] != before[{i}]" for i in {*self.order} - {feature}
            )
            or "false"
        )
        changed_donors = (
            _select_donors(self.moving.where(row_changed), feature, self.width, source)
            for source in ("values", "before")
        )
        recipients = _select_recipients(self.moving, feature, self.width)
        neighbors_df = NeighborIndex.build(
            union_all(changed_donors), 1, may_collect=False
        ).search(recipients, self.gaps[feature])
        neighbor_changed = f"exists(neighbors, near -> near.squared <= radii[{feature}] + {TIE_MARGIN})"
        return checkpoint(
            neighbors_df.withColumn(
                "stale", expr(f"{row_changed} OR {neighbor_changed}")
            ).drop("neighbors")
        )

    def _visit(self, feature: int) -> None:
        def replace_element(array_col: str, new_value: Column) -> Column:
            return F.transform(
                array_col, lambda x, i: when(i == feature, new_value).otherwise(x)
            )

        is_missing = isnull(col("observed")[feature])
        stale_df = self.moving.where(is_missing)
        result_df = self.moving.where(~is_missing)
        stale_count = self.gaps[feature]
        if self.rounds:
            recipients = self._with_staleness(feature)
            stale_df = recipients.where("stale")
            result_df = result_df.unionByName(
                recipients.where("NOT stale").drop("stale")
            )
            stale_count = stale_df.count()
        if stale_count:
            neighbors_df = self.fixed_donors[feature].search(
                _select_recipients(stale_df, feature, self.width), stale_count
            )
            neighbors_df = _select_recipients(
                checkpoint(neighbors_df.withColumnRenamed("neighbors", "fixed")),
                feature,
                self.width,
            )
            donors = _select_donors(self.moving, feature, self.width)
            neighbors_df = NeighborIndex.build(
                donors, NEIGHBORS, self.training_rows, may_collect=False
            ).search(neighbors_df, stale_count)
            neighbors_df = neighbors_df.withColumn(
                "neighbors",
                F.slice(sort_array(concat("fixed", "neighbors")), 1, NEIGHBORS),
            )
            radii = replace_element("radii", array_max("neighbors.squared"))
            neighbors_df = neighbors_df.withColumns(
                {
                    "filled": replace_element("values", mean_neighbor_value()),
                    "radii": radii,
                }
            )
            result_df = result_df.unionByName(
                neighbors_df.select(*result_df.columns, "filled"),
                allowMissingColumns=True,
            )
        values = coalesce("filled", "values") if stale_count else col("values")
        updated_df = result_df.withColumn(
            "before", replace_element("before", col("values")[feature])
        )
        self.moving = self.versions.store(
            updated_df.withColumn("values", values).drop("filled")
        ).coalesce(self.partitions)
