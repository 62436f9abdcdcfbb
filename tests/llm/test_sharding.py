import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from riskward.llm import jobs
from riskward.llm.sharding import HashRing, assign_shards
from tests.llm.corpus import assert_no_python, collect_by_id, documents


@pytest.mark.parametrize(
    "ring", [HashRing(), HashRing(5, 2), HashRing(7, 3, slack=0.1), HashRing(1, 1)]
)
def test_shard_assignment_matches_sequential_insertion(spark, ring):
    sharded_df = assign_shards(spark.range(3_001).toDF("doc_id"), ring).withColumn(
        "position", xxhash64("doc_id")
    )
    loads = Counter()
    capacities = ring.capacities(3_001)
    for row in sorted(sharded_df.collect(), key=lambda row: row.position):
        node_index = bisect_left(ring.nodes, (row.position,))
        shard = next(
            s
            for _, s in ring.nodes[node_index:] + ring.nodes[:node_index]
            if loads[s] < capacities[s]
        )
        assert (row.shard, row.slot) == (shard, loads[shard])
        loads[shard] += 1


def test_adding_shards_or_rows_reassigns_few_rows(spark):
    def get_assignments(num_rows: int, num_shards: int) -> dict:
        return dict(
            assign_shards(spark.range(num_rows).toDF("doc_id"), HashRing(num_shards))
            .drop("slot")
            .collect()
        )

    before = get_assignments(24_000, 24)
    for after, max_moved_fraction in (
        (get_assignments(24_000, 25), 0.09),
        (get_assignments(24_240, 24), 0.01),
    ):
        assert sum(
            after[doc_id] != shard for doc_id, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_sample_corpus_is_sharded_evenly_without_python_udfs(
    spark, sample_dir, sample_texts
):
    sharded_df = jobs.shard_documents(spark, sample_dir)
    assert_no_python(sharded_df)
    rows = collect_by_id(sharded_df)
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows.items()
    } == expected
    counts = Counter(row["shard"] for row in rows.values())
    assert (
        sorted(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_duplicate_and_null_ids_get_unique_slots_in_tiebreaker_order(spark):
    docs_df = documents(spark, ["b", None, "a", "z", "z"], [3, 3, 3, None, None])
    rows = assign_shards(docs_df, HashRing(1), ties=["text"]).orderBy("slot").collect()
    assert [row.slot for row in rows] == [0, 1, 2, 3, 4]
    assert [row.text for row in rows if row.doc_id] == [None, "a", "b"]
