import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from riskward.llm import jobs, minhash, near_duplicates
from riskward.llm.components import connected_components
from riskward.llm.frames import aggregate_for_skew_join
from riskward.llm.minhash import MinHash
from riskward.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from riskward.runtime.small import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    get_executed_plan,
    prose,
)


def collect_groups(groups_df) -> dict:
    return {doc_id: tuple(rest) for doc_id, *rest in groups_df.collect()}


def assert_matches_brute_force(spark, texts) -> dict:
    actual = collect_groups(near_duplicate_groups(documents(spark, texts)))
    assert actual == brute_force.near_duplicates(dict(enumerate(texts)))
    return actual


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_groups(
        jobs.group_near_duplicates(spark, sample_dir)
    ) == brute_force.near_duplicates(sample_texts)


def test_edge_case_texts_and_jaccard_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    actual = assert_matches_brute_force(
        spark,
        [
            *map(" ".join, (words, words[:79], other_words, other_words[:78])),
            *EDGE_CASE_TEXTS,
            None,
            "",
        ],
    )
    assert (actual[1], actual[3]) == ((75, 0, False), (74, 3, True))


def test_keeps_one_row_per_duplicate_group(spark):
    texts = [
        prose(1),
        prose(1),
        mutate_text(prose(1), 0, 1),
        prose(2),
        prose(2),
        None,
        None,
        prose(1),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, [4, 4, 9, 7, 5, 1, 2, None])
    )
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        2,
        4,
        5,
        None,
    ]


def test_signatures_match_circulant_minhash_definition():
    hasher = MinHash(bands=4, rows=3)
    (shingles,) = hasher.shingle_sets(pa.array([prose(0, 700)], pa.large_binary()))
    first_perm, shifted_perms = minhash._build_permutations(hasher.seed, 12)
    second_perm = shifted_perms[:, 0]
    assert np.array_equal(
        np.sort(first_perm), np.arange(minhash.PERMUTATION_SIZE)
    ) and np.array_equal(np.sort(second_perm), np.sort(first_perm))
    expected = [
        np.roll(second_perm, -shift)[
            first_perm[shingles % minhash.PERMUTATION_SIZE]
        ].min()
        for shift in range(12)
    ]
    assert hasher.signatures([shingles]).tolist() == [expected]


def test_lsh_collision_rate_at_threshold_matches_theory():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, (3_000, 80))
    left, right = (
        MinHash().buckets(list(shingle_sets))
        for shingle_sets in (values[:, :70], values[:, 10:])
    )
    assert (left == right).any(axis=1).all()
    assert (left == right).mean() == pytest.approx(0.75**5, rel=0.03)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    nodes = random.Random(0).sample(range(1_500), 1_500)
    edges = [
        *zip(nodes[:600], nodes[1:601]),
        *((nodes[700], n) for n in nodes[700:1_200]),
        (nodes[5], nodes[400]),
    ]
    edges_df = create_local_df(
        spark, [*edges, *edges[:9], (None, 3), (None, None)], "a long, b long"
    )
    expected = {
        node: root
        for node, root in brute_force.components(nodes, edges).items()
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_joining_aggregate_on_hot_key_triggers_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "4k")
    skewed_df = session.range(40_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 10 = 0, id, 0) AS bucket"
    )
    joined_df = skewed_df.join(
        aggregate_for_skew_join(skewed_df, "bucket", count("*")), "bucket"
    )
    assert len(joined_df.collect()) == 40_000 and "skew=true" in get_executed_plan(
        joined_df
    )
