import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskward.llm import packing, tokens
from riskward.llm.packing import AttentionCost, pack_balanced, pack_documents
from riskward.llm.tokens import Tokenization
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, collect_sorted

FRAGMENTS = ["<|endoftext|>", "'s", *"'aZ9.,! \n\u0301\u0338ΣİÉß\u00a0"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer(tokenization, plain_ids, texts):
    token_ids, offsets = tokenization.encode(pa.array(texts, pa.large_binary()))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_word_cache_is_bounded(tokenization, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    monkeypatch.setattr(tokens, "_encoders", {})
    for text in map(prose, range(20)):
        assert tokenization.encode(pa.array([text], pa.large_binary()))[
            0
        ].tolist() == plain_ids(text)
    assert [len(encoder.known) for encoder in tokens._encoders.values()] == [100]


def test_whitespace_preserving_tokenizer_encodes_unsplit_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces,\nand a line."
    token_ids, _ = Tokenization.load(spark, path, 50_256).encode(
        pa.array([text], pa.large_binary())
    )
    assert token_ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 50_256]


@settings(deadline=None)
@given(st.lists(st.integers(1, 512), max_size=60))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(lengths):
    cost = AttentionCost(1, 1 / 64)
    num_sequences = -(-sum(lengths) // 512)
    remaining = list(lengths)
    used = defaultdict(int)
    loads = dict.fromkeys(range(num_sequences), 0.0)
    for chunk_id, start, length, sequence_id, offset in pack_balanced(
        lengths, 512, cost
    ):
        assert (
            remaining[chunk_id] == max(remaining) == lengths[chunk_id] - start
            and offset == used[sequence_id] <= 512 - length
        )
        if candidates := [
            (load, i)
            for i, load in loads.items()
            if used[i] + remaining[chunk_id] <= 512
        ]:
            assert (sequence_id, length) == (min(candidates)[1], remaining[chunk_id])
        remaining[chunk_id] -= length
        used[sequence_id] += length
        loads[sequence_id] = loads.get(sequence_id, 0) + cost(length)
    assert not any(remaining)


def test_balanced_packing_has_lower_cost_deviation_than_concat_and_split():
    rng = random.Random(0)
    cost = AttentionCost(1, 1 / 1024)
    lengths = [min(4096, int(rng.lognormvariate(6, 0.7))) for _ in range(5_000)]
    balanced_costs = defaultdict(float)
    for _, _, length, sequence_id, _ in pack_balanced(lengths, 4096, cost):
        balanced_costs[sequence_id] += cost(length)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 4096))
    # Compare median absolute deviations: one very long document can dominate its sequence's cost regardless of balancing.
    costs_by_strategy = list(balanced_costs.values()), np.bincount(
        boundaries[:-1] // 4096, cost(np.diff(boundaries))
    )
    balanced_mad, baseline_mad = (
        np.median(np.abs(costs - np.median(costs))) for costs in costs_by_strategy
    )
    assert balanced_mad < baseline_mad / 5


def test_packing_preserves_all_tokens_and_fills_sequences(
    spark, tokenization, plain_ids, sample_texts, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_BYTES", 1 << 20)
    texts = [*EDGE_CASE_TEXTS, *sample_texts.values()]
    chunks = collect_sorted(pack_documents(documents(spark, texts), tokenization))
    assert chunks == collect_sorted(
        pack_documents(documents(spark, texts).repartition(11, "text"), tokenization)
    )
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = np.frombuffer(chunk["ids"], "<u2")
        assert (chunk["start"], chunk["length"]) == (
            len(tokens_by_doc[chunk["doc_id"]]),
            len(token_ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(token_ids.astype("<u4").tobytes())
        tokens_by_doc[chunk["doc_id"]] += token_ids.tolist()
    assert tokens_by_doc == {
        doc_id: plain_ids(text) for doc_id, text in enumerate(texts)
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert (chunk["offset"], chunk["doc_tokens"]) == (
            sequence_lengths[chunk["sequence_id"]],
            len(tokens_by_doc[chunk["doc_id"]]),
        )
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) == 4096 and sum(
        sequence_lengths.values()
    ) > 0.98 * 4096 * len(sequence_lengths)


def test_packs_duplicate_rows_and_null_ids(spark, tokenization):
    chunks_df = pack_documents(
        documents(spark, ["a b", "a b", None], [1, 1, None]), tokenization
    ).orderBy("offset")
    assert chunks_df.select("doc_id", "length", "offset").collect() == [
        (1, 3, 0),
        (1, 3, 3),
        (None, 1, 6),
    ]


def test_documents_with_same_id_are_distributed_across_pools(
    spark, tokenization, monkeypatch
):
    texts, num_pools = list(map(prose, range(200))), 5
    total_bytes = sum(
        len(text.encode()) + packing.DOCUMENT_OVERHEAD_BYTES for text in texts
    )
    monkeypatch.setattr(packing, "POOL_BYTES", total_bytes // num_pools + 1)
    chunks = (
        pack_documents(documents(spark, texts, [None] * len(texts)), tokenization)
        .filter("start = 0")
        .collect()
    )
    pool_sizes = np.bincount([chunk.sequence_id % num_pools for chunk in chunks])
    assert (
        pool_sizes.sum() == len(texts) and pool_sizes.max() < 2 * len(texts) / num_pools
    )
