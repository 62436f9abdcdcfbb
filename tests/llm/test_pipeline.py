import numpy as np
import pyarrow as pa

import corpus_pipeline
from tests.llm.corpus import collect_by_id, documents, mutate_text, prose
from tests.support import get_file_mtimes, fail_after_commit, write_inputs

ITEM = prose("item", 20)
BENCHMARK = pa.table({"item_id": [1], "text": [ITEM]})

# Fake credential for testing only.
CREDENTIAL = "7be04a91c35d28f6e1b09a47d3c58e2f60a1b9c4"


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, plain_ids, tmp_path
):
    expected_texts = {
        0: prose(0),
        4: f"{prose(4)} x […] y",
        6: f'{prose(6)} token = "[SECRET]"',
    }
    texts = [
        prose(0),
        mutate_text(prose(0), 0, 1),
        prose(2, 20) + f" {prose(2, 20)}",
        None,
    ]
    texts += [
        expected_texts[4].replace("[…]", ITEM),
        ITEM,
        expected_texts[6].replace("[SECRET]", CREDENTIAL),
        prose(0),
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        documents=documents(spark, texts).toArrow(),
        benchmark=BENCHMARK,
    )
    with fail_after_commit("near_dedup"):
        corpus_pipeline.run(spark, data_dir, tmp_path / "out")
    mtimes_before_resume = get_file_mtimes(tmp_path / "out")
    chunks = collect_by_id(corpus_pipeline.run(spark, data_dir, tmp_path / "out"))
    assert mtimes_before_resume.items() <= get_file_mtimes(tmp_path / "out").items()
    tokens_by_doc = {
        doc_id: np.frombuffer(chunk["ids"], "<u2").tolist()
        for doc_id, chunk in chunks.items()
    }
    assert tokens_by_doc == {
        doc_id: plain_ids(text) for doc_id, text in expected_texts.items()
    }
    cleaned_df = spark.read.parquet(str(tmp_path / "out" / "secret_scan"))
    assert dict(cleaned_df.select("doc_id", "n_chars").collect()) == {
        doc_id: len(text) for doc_id, text in expected_texts.items()
    }


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        documents=documents(spark, [None, "short"]).toArrow(),
        benchmark=BENCHMARK[:0],
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
