"""Jobs that run each operator on a full table with production settings and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    transform,
)

from riskward.llm.decontamination import decontaminate
from riskward.llm.frames import literal_table
from riskward.llm.near_duplicates import near_duplicate_groups
from riskward.llm.packing import pack_documents
from riskward.llm.pii import find_personal_data
from riskward.llm.pii_examples import generate_seed_examples
from riskward.llm.repetition import judge_repetition
from riskward.llm.secret_examples import generate_seed_findings
from riskward.llm.secret_scan import SecretForest, scan_secrets
from riskward.llm.sharding import assign_shards
from riskward.llm.tagger import ShapeTagger
from riskward.llm.texts import as_bytes
from riskward.llm.tokens import Tokenization
from riskward.llm.toxicity import ToxicityModel
from riskward.llm.training_order import write_training_order
from riskward.llm.url_filter import filter_urls
from riskward.sources.tables import read_table

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 75% similarity on five-word shingles, and keep the first of each group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def report_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it is suitable for training."""
    return judge_repetition(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("covered_fraction", "longest_repeat"),
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences with balanced attention cost, and return the packed segments."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), Tokenization.load(spark)
    ).drop("ids")


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with a benchmark item, and summarise the matched items."""
    decontaminated = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return decontaminated.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        *("contaminated", "longest_match", "hit_spans"),
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in each document without exposing their values."""
    forest = SecretForest.fit(generate_seed_findings(spark))
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), forest, path_col="source"
    )
    return scanned.select("doc_id", "n_candidates", "n_secrets", "secrets")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to the rules matching its aliases."""
    rules = literal_table(spark, URL_RULES, "verdict string, host string, path string")
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def write_token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to binary shards as shuffled sequences of 4,096 token ids, and return their locations."""
    return write_training_order(
        spark, f"{data_dir}/documents.parquet", Tokenization.load(spark), output_dir
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one. ``size`` includes 8 bytes for the id."""
    size = (length(as_bytes("text")) + 8).cast("long")
    checksum = crc32(as_bytes("text"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    sharded = assign_shards(docs, ties=["size", "text_crc32"])
    return sharded.selectExpr(
        *docs.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a fifth of them out of training for evaluation."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "margin"
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the PII spans in each document without exposing their values."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(
        read_table(spark, data_dir, "documents"),
        ShapeTagger.fit(generate_seed_examples(spark)),
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        format_spans("model_spans").alias("model_spans"),
    )
