import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskward.llm import jobs, training_order
from riskward.llm.feistel import FeistelPermutation
from riskward.llm.training_order import read_sequences, write_training_order
from riskward.llm.tokens import Tokenization
from riskward.runtime import files
from riskward.runtime.scratch import get_scratch_folder
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, prose, collect_sorted
from tests.support import fail_before_commit


def write_table(folder, doc_ids, texts) -> str:
    """Write documents with extra columns to three Parquet files with small row groups, and return the path."""
    folder.mkdir()
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    table = pa.table(
        columns
        | {
            name: pa.nulls(len(doc_ids), pa.string())
            for name in [*CONFLICTING_COLUMNS, "split", "_metadata"]
        }
    )
    for part in range(3):
        rows = table[part * len(doc_ids) // 3 : (part + 1) * len(doc_ids) // 3]
        pq.write_table(rows, folder / f"part-{part}.parquet", row_group_size=7)
    return str(folder)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.backward(slots).tolist()


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15, "a")
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(indices)), indices
    )


def test_shards_round_trip_corpus_and_resume_from_any_slot(
    spark, tokenization, plain_ids, tmp_path, monkeypatch
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(60)), prose(0), "no id"]
    doc_ids = [*range(len(texts) - 2), len(EDGE_CASE_TEXTS), None]
    table_path = write_table(tmp_path / "docs", doc_ids, texts)
    options = {"sequence_length": 128, "shard_sequences": 500}
    rows = collect_sorted(
        write_training_order(
            spark, table_path, tokenization, tmp_path / "out", **options
        )
    )
    index = sorted(rows, key=lambda row: row["slot"])
    shards_dir = str(tmp_path / "out" / "shards")
    sequences = list(read_sequences(shards_dir))
    expected_index = [
        (slot, slot // 500, slot % 500 * 256, zlib.crc32(seq))
        for slot, seq in enumerate(sequences)
    ]
    assert [
        (row["slot"], row["shard"], row["byte_offset"], row["crc32"]) for row in index
    ] == expected_index

    tokens, token_doc_ids = zip(
        *(
            (token, doc_id)
            for doc_id, text in zip(doc_ids, texts)
            for token in plain_ids(text)
        )
    )
    assert sorted(row["sequence_id"] for row in index) == list(
        range(-(-len(tokens) // 128))
    )
    for row, sequence in zip(index, sequences):
        token_slice = slice(128 * row["sequence_id"], 128 * row["sequence_id"] + 128)
        assert sequence.tolist() == [
            *tokens[token_slice],
            *[2] * (128 - row["n_tokens"]),
        ]
        assert row["doc_ids"] == list(dict.fromkeys(token_doc_ids[token_slice]))
    for slot in (499, 500, 777, len(index)):
        assert np.array_equal(list(read_sequences(shards_dir, slot)), sequences[slot:])

    monkeypatch.setattr(training_order, "cores", lambda _: 1)
    assert (
        collect_sorted(write_training_order(spark, table_path, tokenization, **options))
        == rows
    )


def test_tokenizes_each_text_once_and_cleans_up_staged_tokens(
    spark, tokenization, plain_ids, tmp_path
):
    texts = [*map(prose, range(30))]
    tokenized_count = spark.sparkContext.accumulator(0)

    class CountingTokenization(Tokenization):
        def encode(self, batch):
            tokenized_count.add(len(batch))
            return super().encode(batch)

    def list_step_dirs() -> list[str]:
        return [
            name
            for name in files.list_names(spark, get_scratch_folder(spark))
            if name.startswith("step-")
        ]

    table_path = write_table(tmp_path / "docs", range(30), texts)
    existing_dirs = list_step_dirs()
    index_df = write_training_order(
        spark,
        table_path,
        CountingTokenization(**vars(tokenization)),
        sequence_length=64,
        shard_sequences=9,
    )
    assert sum(row.n_tokens for row in index_df.collect()) == sum(
        len(plain_ids(text)) for text in texts
    )
    assert tokenized_count.value == len(texts) and list_step_dirs() == existing_dirs


def test_index_is_independent_of_staged_token_read_order(
    spark, tokenization, tmp_path, monkeypatch
):
    table_path = write_table(tmp_path / "docs", range(30), [*map(prose, range(30))])
    original_set_aside = training_order._set_aside

    def build_index() -> list:
        return collect_sorted(
            write_training_order(
                spark, table_path, tokenization, sequence_length=64, shard_sequences=9
            )
        )

    expected = build_index()
    monkeypatch.setattr(
        training_order,
        "_set_aside",
        lambda df: original_set_aside(df.repartition(2, "doc_id")),
    )
    assert build_index() == expected


def test_empty_table_produces_no_shards(spark, tokenization, tmp_path):
    assert write_training_order(
        spark, write_table(tmp_path / "docs", [], []), tokenization, tmp_path
    ).isEmpty()
    assert not list(read_sequences(str(tmp_path / "shards")))


def test_interrupted_run_commits_nothing_and_can_be_retried(
    spark, tiny_dir, sample_dir, tmp_path
):
    with fail_before_commit("shards"):
        jobs.write_token_shards(spark, tiny_dir, tmp_path)
    assert not (tmp_path / "shards").exists()
    assert jobs.write_token_shards(spark, tiny_dir, tmp_path).count() == len(
        list(read_sequences(f"{tmp_path}/shards"))
    )
    with pytest.raises(ValueError, match="other documents"):
        jobs.write_token_shards(spark, sample_dir, tmp_path)
