"""Tests for chained imputation: numeric against a brute-force reference, categorical by its properties."""

import numpy as np
import pandas as pd
import pytest

from riskward.kernels.category_forest import CategoryForest, merge_cells
from riskward.kernels.chaining import ImputationChain
from riskward.operators import categorical_imputation, numeric_imputation, shared_rounds
from riskward.operators.categorical_imputation import CategoryImputer
from riskward.operators.numeric_imputation import ChainedImputer, StoppingCriteria
from riskward.operators.preparation import feature_columns, holdout_part
from riskward.plans import preparation
from riskward.sources.tables import read_cohorts, read_table
from riskward.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    replace_columns,
    to_sorted_pandas,
    read_input,
    write_inputs,
)


def brute_force_chained_impute(
    cases: pd.DataFrame, max_rounds: int = 100, tolerance: float = 1e-3
):
    """Return the imputed numeric columns and the number of rounds. Expects cases sorted by ``case_id``."""
    is_train = (cases.split == "train").to_numpy()
    columns = cases[is_train].select_dtypes(float).dropna(axis=1, how="all").columns
    missing = cases[columns].isna().to_numpy()
    values = cases[columns].fillna(cases[is_train][columns].mean()).to_numpy()
    for rounds in range(1, max_rounds + 1):
        previous = values.copy()
        for feature in missing[is_train].sum(axis=0).argsort(kind="stable"):
            is_donor, predictors = is_train & ~missing[:, feature], np.delete(
                values, feature, axis=1
            )
            sq_distances = sum(
                np.square(column[missing[:, feature], None] - column[is_donor])
                for column in predictors.T
            )
            by_distance_then_id = np.rint(sq_distances * 1e6).astype(
                int
            ) * is_donor.sum() + np.arange(is_donor.sum())
            nearest = np.sort(by_distance_then_id, axis=1)[:, :5] % is_donor.sum()
            values[missing[:, feature], feature] = values[is_donor, feature][
                nearest
            ].mean(axis=1)
        if (
            np.abs(values - previous)[is_train].sum(axis=1).max()
            < tolerance * cases[is_train][columns].abs().max().max()
        ):
            break
    return pd.DataFrame(values, columns=columns), rounds


def test_chained_imputation_matches_brute_force(spark, sample_dir):
    cases = to_sorted_pandas(read_cohorts(spark, sample_dir), "case_id")
    expected, rounds = brute_force_chained_impute(cases)
    expected.index = pd.MultiIndex.from_frame(cases[["split", "case_id"]])
    imputed = preparation.impute_numeric_chained(spark, sample_dir).collect()
    assert len(imputed) == cases[expected.columns].isna().sum().sum() and {
        row.rounds for row in imputed
    } == {rounds}
    assert [row.value for row in imputed] == pytest.approx(
        [expected.at[row[:2], row.feature] for row in imputed]
    )


@pytest.fixture
def gappy_cases(spark, tiny_dir, tmp_path):
    """Cases with missing coordinates, many duplicate rows and a column that is all null in the training set."""
    training = read_input(tiny_dir, "training_cases")
    holdout = read_input(tiny_dir, "holdout_cases")
    training = replace_columns(
        training.take([*range(len(training)), *[7] * 80]),
        case_id=lambda i, _: i * 37 % 331,
        latitude=lambda i, value: value if i % 20 else None,
        date_confirmation_month=None,
    )
    return read_cohorts(
        spark, write_inputs(tmp_path, training_cases=training, holdout_cases=holdout)
    )


def assert_matches_brute_force(cases, criteria: StoppingCriteria):
    imputer, imputed = ChainedImputer.fit_transform(
        cases, feature_columns(cases)[1], criteria
    )
    expected, rounds = brute_force_chained_impute(
        to_sorted_pandas(cases, "case_id"), criteria.max_rounds, criteria.tolerance
    )
    assert imputer.rounds == rounds
    assert to_sorted_pandas(imputed, "case_id")[
        expected.columns
    ].to_numpy() == pytest.approx(expected.to_numpy())


@pytest.mark.parametrize("tolerance", [0.0, 0.002, 0.02])
def test_independent_groups_stop_at_expected_round(gappy_cases, tolerance):
    assert_matches_brute_force(gappy_cases, StoppingCriteria(20, tolerance))


def test_groups_merge_when_too_close_or_short_of_donors(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(numeric_imputation, "_FIRST_REACH_IN_VARIANCES", 0.0)
    assert_matches_brute_force(read_cohorts(spark, tiny_dir), StoppingCriteria(10, 0.0))


def test_cycle_skipping_matches_stepwise_run():
    rng = np.random.default_rng(0)
    values = rng.integers(9, size=(150, 3)).astype(float)
    missing = rng.random((150, 3)) < 0.4
    skipping, stepwise = (
        ImputationChain(np.where(missing, 4.0, values), missing, np.ones(150, bool), 5)
        for _ in range(2)
    )
    assert skipping.run(range(3), 301) == [
        stepwise.run(range(3), 1)[0] for _ in range(301)
    ]
    assert np.array_equal(skipping.values, stepwise.values)


def test_reloaded_imputer_reproduces_holdout_imputations(spark, gappy_cases, tmp_path):
    imputer, imputed = ChainedImputer.fit_transform(
        gappy_cases, feature_columns(gappy_cases)[1]
    )
    loaded = ChainedImputer.load(
        Workspace.open(spark, tmp_path).stage("imputer", imputer.save)
    )
    assert_same_rows(loaded.transform(holdout_part(gappy_cases)), holdout_part(imputed))


def test_single_pass_writes_both_tables_without_numeric_nulls(
    spark, tiny_dir, tmp_path
):
    preparation.impute_numeric_neighbors(spark, tiny_dir, tmp_path)
    for name, source in (("train", "training_cases"), ("test", "holdout_cases")):
        written = pd.read_parquet(tmp_path / name)
        assert (
            len(written) == len(read_input(tiny_dir, source))
            and written.select_dtypes(float).notna().all().all()
        )


def test_categories_are_imputed_from_other_columns(spark, sample_dir):
    imputed = to_sorted_pandas(
        preparation.impute_categorical_chained(spark, sample_dir), "case_id"
    )
    source = to_sorted_pandas(
        read_table(spark, sample_dir, "training_cases"), "case_id"
    )[imputed.columns]
    assert ((imputed == source) | source.isna()).all().all()
    assert all(imputed[name].isin(source[name].dropna()).all() for name in imputed)
    mode_by_age = source.age.map(
        source.dropna(subset="occupation")
        .groupby("age")
        .occupation.agg(lambda s: s.mode()[0])
    )
    missing = source.occupation.isna()
    assert (imputed.occupation == mode_by_age)[missing].mean() > (
        mode_by_age == source.occupation.mode()[0]
    )[missing].mean()


def test_split_from_sparse_counts_matches_exhaustive_search(monkeypatch):
    monkeypatch.setattr(
        "riskward.kernels.category_forest.bootstrap_weights",
        lambda keys, copies, tree: 1.0 * copies,
    )
    rng = np.random.default_rng(0)
    inputs = rng.integers(300, size=900)
    weights = rng.integers(1, 5, size=900)
    codes = np.array([inputs, (inputs // 17 + rng.integers(6, size=900)) % 20])

    def impurity(mask: np.ndarray) -> float:
        return (
            weights[mask].sum()
            - np.square(np.bincount(codes[1, mask], weights[mask])).sum()
            / weights[mask].sum()
        )

    forest, node_masks = CategoryForest.seedlings(1, np.array([300, 20]), 1, 0), [
        np.ones(900, bool)
    ]
    for _ in range(3):
        partial_counts = (
            dict(forest.count(codes[:, half::2], weights[half::2]))[0]
            for half in (0, 1)
        )
        forest = forest.deepened(
            {0: forest.decide(0, merge_cells(*partial_counts), is_last=False)}
        )
        thresholds = forest.cuts[0, len(node_masks) :]
        for mask, threshold in zip(node_masks, thresholds):
            candidates = [threshold, *np.unique(inputs[mask])[:-1]]
            chosen, *others = (
                impurity(mask & (inputs <= c)) + impurity(mask & (inputs > c))
                for c in candidates
            )
            assert chosen == pytest.approx(min(others))
        node_masks = [
            mask & ((inputs > threshold) == side)
            for mask, threshold in zip(node_masks, thresholds)
            for side in (0, 1)
        ]


def fills(cases, condition: str = "true") -> set:
    flagged = cases.withColumn("was_gap", cases.answer.isNull())
    _, imputed = CategoryImputer.fit_transform(flagged, ["hint", "answer"])
    return {row.answer for row in imputed.where(f"was_gap AND {condition}").collect()}


@pytest.mark.parametrize("hints", [64, 500])
def test_single_value_of_high_cardinality_predictor_determines_imputation(spark, hints):
    cases = spark.range(20 * hints).selectExpr(
        "id AS case_id",
        f"format_string('%03d', id % {hints}) AS hint",
        f"CASE WHEN id < {hints} THEN NULL WHEN hint = '037' THEN 'special' ELSE 'usual' END AS answer",
    )
    assert fills(cases, "hint = '037'") == {"special"} and fills(
        cases, "hint != '037'"
    ) == {"usual"}


@pytest.mark.parametrize("values, copies", [(1_100, 8), (30_000, 1)])
def test_imputes_rare_value_of_high_cardinality_target(spark, values, copies):
    cases = spark.range(-9, values * copies).selectExpr(
        "id AS case_id",
        "IF(id < 0, 'odd', string(id % 3)) AS hint",
        f"CASE WHEN id < -6 THEN NULL WHEN id < 0 THEN 'rare' ELSE string(id % {values}) END AS answer",
    )
    assert fills(cases) == {"rare"}


def test_imputation_ignores_holdout_values_and_all_null_columns(spark):
    cases = spark.range(900).selectExpr(
        "id AS case_id",
        "IF(id < 300, 'train', 'test') AS split",
        "string(id % 2) AS hint",
        """CASE WHEN id % 7 = 0 THEN NULL WHEN id >= 300 THEN 'unseen' WHEN id % 5 = 0 THEN concat('rare', id)
           ELSE string(id % 2) END AS answer""",
        "string(null) AS empty",
    )
    imputed = CategoryImputer.fit_transform(cases, ["hint", "answer", "empty"])[
        1
    ].where("case_id % 7 = 0")
    assert imputed.selectExpr("bool_and(answer <=> hint)", "count(empty)").first() == (
        True,
        0,
    )


def test_category_blocks_emit_few_duplicate_histogram_cells(spark, monkeypatch):
    emitted_cells = []
    original_grow = categorical_imputation._grow

    def spy_grow(block_rdd, forest):
        counts = block_rdd.flatMap(
            lambda block: forest.count(block.codes, block.copies)
        ).collect()
        emitted_cells.append(
            np.concatenate([parts[0][0] for tree, parts in counts if tree == 0])
        )
        return original_grow(block_rdd, forest)

    monkeypatch.setattr(categorical_imputation, "_grow", spy_grow)
    monkeypatch.setattr("riskward.runtime.blocks.PARTITION_ROWS", (2_000, 2_000))
    predictors = [
        f"string(pmod(xxhash64(id, {n}), 5)) AS {name}" for n, name in enumerate("abc")
    ]
    cases = spark.range(20_000).selectExpr(
        "id AS case_id", "IF(id % 11 = 0, NULL, string(id % 200)) AS town", *predictors
    )
    _, imputed = CategoryImputer.fit_transform(cases, ["town", *"abc"], max_rounds=1)
    assert imputed.where("town IS NOT NULL").count() == 20_000 and len(
        emitted_cells[0]
    ) < 1.2 * len(np.unique(emitted_cells[0]))


def test_join_rounds_keep_plan_size_estimate_small(spark, monkeypatch, capsys):
    monkeypatch.setattr("riskward.operators.neighbors.CELL_ROWS", 100)
    observed = "array(IF(id % 4 = 0, NULL, id % 17), IF(id % 4 = 1, NULL, id % 23), double(id)) AS observed"
    state = spark.range(0, 480, 1, 2).selectExpr(
        "id AS case_id", "1 AS copy", "true AS trains", observed
    )
    state = state.selectExpr(
        "*", "transform(observed, value -> nvl(value, 9D)) AS values"
    )
    runner = numeric_imputation._JoinRoundRunner(state, [0, 1], 480, [120, 120, 0])
    runner.run_round()
    runner.state().explain("cost")
    estimate = capsys.readouterr().out.split("sizeInBytes=")[1]
    assert estimate.split()[1].startswith("KiB") and runner.state().count() == 480


def test_join_rounds_do_not_broadcast_changing_donors(spark, monkeypatch):
    observed = "array(IF(id % 4 = 0, NULL, id % 17), IF(id % 4 = 1, NULL, id % 23), double(id)) AS observed"
    state = spark.range(0, 120, 1, 2).selectExpr(
        "id AS case_id", "1 AS copy", "true AS trains", observed
    )
    state = state.selectExpr(
        "*", "transform(observed, value -> nvl(value, 9D)) AS values"
    )
    initial = to_sorted_pandas(state, "case_id")
    runner = numeric_imputation._JoinRoundRunner(state, [0, 1], 120, [30, 30, 0])
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda donors: pytest.fail("donors were collected"),
    )
    chain = ImputationChain(
        np.stack(initial["values"]),
        np.isnan(np.stack(initial.observed).astype(float)),
        np.ones(120, bool),
        5,
    )
    assert [runner.run_round(), runner.run_round()] == pytest.approx(
        chain.run([0, 1], 2)
    )
    assert np.stack(
        to_sorted_pandas(runner.state(), "case_id")["values"]
    ) == pytest.approx(chain.values)


@pytest.mark.parametrize("rule", [StoppingCriteria(5, 0.0), StoppingCriteria(5, 0.02)])
def test_single_group_split_across_tasks_matches_brute_force(
    gappy_cases, monkeypatch, rule
):
    monkeypatch.setattr(numeric_imputation, "cores", lambda spark: 4)
    monkeypatch.setattr(numeric_imputation, "LANE_GAPS", 5)
    monkeypatch.setattr(shared_rounds, "UNSHARED_GAPS", 20)
    monkeypatch.setattr(shared_rounds, "VISITS_PER_DEAL", 9)
    monkeypatch.setattr(
        numeric_imputation._RoundRunner,
        "_advance_islands",
        lambda *_: pytest.fail("one task did it all"),
    )
    # With nulls in both coordinates, no feature separates the regions into independent groups.
    cases = gappy_cases.selectExpr(
        "* EXCEPT (longitude)", "IF(case_id % 25 = 1, NULL, longitude) AS longitude"
    )
    assert_matches_brute_force(cases, rule)


def test_voting_prunes_candidates_that_cannot_win(monkeypatch):
    rng = np.random.default_rng(0)
    inputs = rng.integers(12, size=6_000)
    targets = np.where(
        rng.random(6_000) < 0.4, 70 * inputs, rng.integers(900, size=6_000)
    )
    codes = np.array([inputs, np.where(np.arange(6_000) < 500, ~1, targets)])
    forest = CategoryForest.seedlings(1, np.array([12, 900]), 10, 0)
    for level in range(5):
        counts = forest.count(codes, np.ones(6_000, int))
        forest = forest.deepened(
            {tree: forest.decide(tree, cells, level == 4) for tree, cells in counts}
        )
    leaf_probs = np.zeros((forest.cuts.size, 900), np.float32)
    leaf_probs[forest.votes["leaf"], forest.votes["code"]] = forest.votes["share"]
    totals = sum(
        probs[forest._descend(tree, codes[:, :500])]
        for tree, probs in enumerate(np.split(leaf_probs, 10))
    )

    candidates = []
    original_winners = CategoryForest._winners
    monkeypatch.setattr(
        CategoryForest,
        "_winners",
        lambda *args: candidates.extend(args[-1]) or original_winners(*args),
    )
    assert (~forest.refill(codes)[1, :500] == totals.argmax(axis=1)).all() and len(
        candidates
    ) < 50
