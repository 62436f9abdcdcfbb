"""Near-duplicate document clustering using circulant MinHash, LSH banding and exact Jaccard verification.

Any two documents in an LSH bucket are candidates, but a bucket's pairs are never materialized and bucket sizes are
not capped. Each stage passes only unresolved documents to the next:

1. Deduplicate documents with identical shingle sets.
2. Verify each document against one hub, the best-connected member of most of its buckets. This links the bulk of a
   near-duplicate cluster, however large, with one comparison per member.
3. In buckets that still span several clusters, a document can only match through shingles shared with another
   cluster. Prune documents with too few of these, which eliminates the large buckets caused by shared boilerplate.
4. Partition the remainder into blocks of bounded size. Each task verifies all candidate pairs between two blocks that
   are not yet connected, and returns only the edges that merge two clusters.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from riskward.llm.components import connected_components
from riskward.llm.frames import aggregate_for_skew_join
from riskward.llm.minhash import MinHash
from riskward.llm.texts import map_texts, lengths_to_offsets, concat_ranges
from riskward.operators.joins import lookup_join
from riskward.runtime.parallel import ensure_parallelism
from riskward.runtime.scratch import materialize_to_parquet
from riskward.runtime.small import fits_broadcast

# Target shingles per block in stage 4. Each document adds a fixed overhead of DOCUMENT_WEIGHT to its shingle count.
BLOCK_SHINGLES = 1 << 18
DOCUMENT_WEIGHT = 256


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 75,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning only the integer id, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Documents are linked when their shingle sets have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the minimum id in the connected component, and that document is marked ``kept``. A text that is
    null or has no words has an empty shingle set and matches nothing. Texts are never truncated. Rows with the same id
    get the same result; a row with a null id is kept and has no component.
    """
    texts = ensure_parallelism(
        docs.select(col(id_col).cast("long").alias("id"), col(text_col).alias("text"))
    )
    sketch_schema = "size long, fingerprint binary, buckets array<long>"
    sketches = materialize_to_parquet(
        map_texts(
            texts, "text", partial(_compute_sketches, minhash), sketch_schema
        ).drop("text")
    )
    by_fingerprint = sketches.filter("size > 0 AND id IS NOT NULL").groupBy(
        "fingerprint"
    )

    candidates = materialize_to_parquet(
        _find_lsh_candidates(
            by_fingerprint.agg(
                F.min("id").alias("id"), first("buckets").alias("buckets")
            )
        )
    )
    candidate_texts = texts.join(
        _broadcast_if_small(candidates.select("id")), "id", "left_semi"
    )
    shingle_sets = map_texts(
        candidate_texts,
        "text",
        lambda block: {"shingles": minhash.shingle_sets(block)},
        "shingles array<long>",
    )
    components = _cluster_candidates(
        candidates, materialize_to_parquet(shingle_sets.drop("text")), percent
    )

    representatives = by_fingerprint.agg(
        F.min("id").alias("node"), count("*").alias("copies")
    ).join(components, "node", "left")
    component_lookup = representatives.filter(
        "copies > 1 OR component IS NOT NULL"
    ).selectExpr("fingerprint", "nvl(component, node) AS to")
    return lookup_join(
        sketches.drop("buckets"),
        materialize_to_parquet(component_lookup),
        ["fingerprint"],
        "id",
    ).select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        when(col("id").isNotNull(), coalesce("to", "id")).alias("component_id"),
        coalesce(col("to") == col("id"), lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, unchanged, with one row per non-null id."""
    groups = near_duplicate_groups(docs, percent, minhash, id_col, text_col).dropna(
        subset=id_col
    )
    status_by_id = groups.groupBy(id_col).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected = materialize_to_parquet(
        status_by_id.filter("NOT kept OR rows > 1").drop("rows")
    )
    excluded_ids = affected.select(id_col)
    duplicate_ids = affected.filter("kept").select(id_col)
    deduplicated = docs.join(_broadcast_if_small(excluded_ids), id_col, "left_anti")
    if not duplicate_ids.isEmpty():
        duplicate_rows = docs.join(duplicate_ids, id_col, "left_semi").select(
            id_col, text_col, struct("*")
        )
        first_per_id = (
            duplicate_rows.toDF("id", "text", "row")
            .groupBy("id")
            .agg(min_by("row", struct("text")).alias("row"))
        )
        deduplicated = deduplicated.union(first_per_id.select("row.*"))
    return deduplicated.select(*(docs[index] for index in range(len(docs.columns))))


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast the ids if they are small enough, to avoid shuffling the texts they filter."""
    return broadcast(ids) if fits_broadcast(ids) else ids


def _is_similar(intersection_size, size, other_size, percent: int):
    return 100 * intersection_size >= percent * (size + other_size - intersection_size)


def _compute_sketches(minhash: MinHash, texts: pa.LargeBinaryArray) -> dict:
    shingle_sets = minhash.shingle_sets(texts)
    return {
        "size": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "buckets": list(minhash.buckets(shingle_sets)),
    }


def _find_lsh_candidates(representatives: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with their shared ``buckets`` and the sum of bucket sizes as ``pull``."""
    entries = representatives.select("id", explode("buckets").alias("bucket"))
    collisions = entries.join(
        aggregate_for_skew_join(entries, "bucket", count("*").alias("count")).filter(
            "count > 1"
        ),
        "bucket",
    )
    return collisions.groupBy("id").agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("pull")
    )


def _cluster_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    entries = candidates.select("id", "pull", explode("buckets").alias("bucket"))
    components = connected_components(_link_to_hubs(entries, shingle_sets, percent))
    labelled = candidates.join(components.toDF("id", "label"), "id", "left")
    unresolved = materialize_to_parquet(
        _filter_mixed_buckets(
            labelled.selectExpr("id", "nvl(label, id) label", "explode(buckets) bucket")
        )
    )
    if unresolved.isEmpty():
        return components
    shingle_sets = materialize_to_parquet(
        shingle_sets.join(unresolved.select("id").distinct(), "id", "left_semi")
    )
    remaining = _filter_mixed_buckets(
        materialize_to_parquet(_prune_by_overlap(unresolved, shingle_sets, percent))
    )
    tiles = (
        _build_tiles(materialize_to_parquet(_assign_blocks(remaining)))
        .join(shingle_sets, "id")
        .groupBy("first_block", "second_block")
    )
    edges = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, percent), "a long, b long"
    )
    return connected_components(components.union(edges))


def _link_to_hubs(
    entries: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    hubs = aggregate_for_skew_join(
        entries, "bucket", F.max(struct("pull", "id")).alias("hub")
    )
    votes = (
        entries.join(hubs, "bucket").filter("id != hub.id").groupBy("id", "hub").count()
    )
    pairs = votes.groupBy("id").agg(
        F.max(struct("count", "hub"))["hub"]["id"].alias("hub")
    )
    pairs_with_shingles = pairs.join(shingle_sets, "id").join(
        shingle_sets.toDF("hub", "hub_shingles"), "hub"
    )
    intersection = array_intersect("shingles", "hub_shingles")
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (intersection, "shingles", "hub_shingles")
    )
    return pairs_with_shingles.filter(_is_similar(*sizes, percent)).select("id", "hub")


def _filter_mixed_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose bucket has more than one ``label``, adding the bucket's minimum label as ``lowest``."""
    label_ranges = aggregate_for_skew_join(
        entries,
        "bucket",
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
    )
    return entries.join(
        label_ranges.filter("lowest < highest").drop("highest"), "bucket"
    )


def _prune_by_overlap(
    entries: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Keep entries whose document shares enough shingles with other clusters to match, adding its ``size``.

    The upper bound on Jaccard similarity assumes a partner that contains all the shared shingles and whose size is
    the greater of their count and the size of the bucket's smallest set.
    """
    members = entries.select("id", "label").distinct().join(shingle_sets, "id")
    shingles = members.selectExpr(
        "id", "label", "bigint(size(shingles)) AS size", "shingles"
    )
    shingles = shingles.select(
        "id", "label", "size", explode("shingles").alias("shingle")
    )
    cross_cluster_shingles = aggregate_for_skew_join(
        shingles, "shingle", expr("min(label) < max(label) AS crosses")
    ).filter("crosses")
    overlaps = (
        shingles.join(cross_cluster_shingles, "shingle", "left_semi")
        .groupBy("id", "size")
        .count()
    )
    shared_count, size = col("count"), col("size")
    eligible = materialize_to_parquet(
        entries.join(
            overlaps.filter(_is_similar(shared_count, size, shared_count, percent)),
            "id",
        )
    )
    eligible = eligible.join(
        aggregate_for_skew_join(eligible, "bucket", F.min("size").alias("smallest")),
        "bucket",
    )
    return eligible.filter(
        _is_similar(shared_count, size, col("smallest"), percent)
    ).select("id", "label", "size", "bucket")


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Assign each document a ``block``, co-locating neighbours to reduce cross-block comparisons."""
    members = entries.groupBy("id", "label").agg(
        F.max("size").alias("size"),
        F.min("lowest").alias("family"),
        collect_set("bucket").alias("buckets"),
    )
    # Give the cluster whose label equals `family` its own blocks, since they need not be compared with each other.
    members = members.withColumn(
        "family", xxhash64("family", col("label") == col("family"))
    )
    weight = F.sum(col("size") + DOCUMENT_WEIGHT)
    block_counts = aggregate_for_skew_join(
        members, "family", ceil(weight / BLOCK_SHINGLES).alias("parts")
    )
    block = xxhash64("family", pmod(xxhash64("id"), "parts")).alias("block")
    return members.join(block_counts, "family").select(
        "id", "label", block, explode("buckets").alias("bucket")
    )


def _build_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each document to every tile (block pair) in which it has a candidate from another cluster."""
    label_ranges = entries.groupBy("bucket", "block").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    block_pairs = label_ranges.join(
        label_ranges.toDF("bucket", "partner", "partner_low", "partner_high"), "bucket"
    )
    block_pairs = block_pairs.filter(
        "least(low, partner_low) < greatest(high, partner_high)"
    )
    tile_keys = least("block", "partner").alias("first_block"), greatest(
        "block", "partner"
    ).alias("second_block")
    replicated = entries.join(
        block_pairs.select("bucket", "block", "partner"), ["bucket", "block"]
    )
    return replicated.groupBy(*tile_keys, "block", "id", "label").agg(
        collect_list("bucket").alias("buckets")
    )


def _verify_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Verify candidates within one block or between two, and return a spanning forest of edges between labels."""
    tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
    shingle_sets = tile["shingles"].combine_chunks()
    buckets = tile["buckets"].to_pylist()
    labels = tile["label"].to_numpy().copy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    blocks = tile["block"].to_numpy()
    in_first = blocks == blocks[0]
    in_second = blocks == blocks[-1]
    codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    members_by_bucket = defaultdict(list)
    for member in np.flatnonzero(in_second).tolist():
        for bucket in buckets[member]:
            members_by_bucket[bucket].append(member)
    members_by_bucket = {
        bucket: np.array(members) for bucket, members in members_by_bucket.items()
    }

    edges = []
    shingle_mask = np.zeros(len(codes), bool)
    for member in np.flatnonzero(in_first):
        candidates = np.unique(
            np.concatenate([members_by_bucket[bucket] for bucket in buckets[member]])
        )
        candidates = candidates[
            (candidates > member) & (labels[candidates] != labels[member])
        ]
        if not len(candidates):
            continue
        member_codes = codes[offsets[member] : offsets[member + 1]]
        shingle_mask[member_codes] = True
        is_shared = shingle_mask[
            codes[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        shingle_mask[member_codes] = False
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matched_labels = np.unique(
            labels[
                candidates[
                    _is_similar(
                        intersection_sizes, sizes[member], sizes[candidates], percent
                    )
                ]
            ]
        )
        edges += [(labels[member], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[member]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
