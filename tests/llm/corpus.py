"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import cycle

from pyspark.sql import DataFrame

from riskward.runtime.small import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """id kept Size bucket label row rank position segment cell shard slot score margin spans secrets document
n_words pool ids start clean_text redacted_text component_id count hash""".split()


def prose(seed, words: int = 80) -> str:
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu vé zü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def mutate_text(text: str, seed, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  TWO three",
    "one two\nthree",
    "Ünï ünï\u00a0no-break\u2003space 語 😀 \x00 nul\x1c\x85",
    "ha " * 30_000,
    "a" * 200_000,
    "same line\nsame line\n \n \nsame line\r\n<b>#1 & *2*</b>\n\n",
    prose("long", 120_000),
    prose("tie"),
    prose("tie"),
]


def documents(spark, texts, doc_ids=None) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``texts``, with nulls in the metadata columns."""
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    rows = zip(
        doc_ids,
        texts,
        cycle([None]),
        cycle(["web", None]),
        (len(text) if text else None for text in texts),
    )
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def collect_by_id(df: DataFrame, key_col: str = "doc_id") -> dict:
    return {row[key_col]: row for row in df.toArrow().to_pylist()}


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.toArrow().to_pylist(), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python(df: DataFrame) -> None:
    assert not any(
        keyword in get_executed_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD", "NestedLoop")
    )
