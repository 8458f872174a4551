"""Similarity self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Compute a MinHash sketch of each text. Texts with the same word sequence share a digest (the
   ``wording`` column) and are deduplicated, so exact duplicates never generate pairs.
2. Shuffle the distinct texts by band hash. Texts that share an LSH bucket are candidates.
3. Partition the candidates into blocks of bounded size, co-locating likely matches. A *tile* is a
   pair of blocks that share a bucket. Each candidate pair belongs to exactly one tile, where it is
   verified against the full n-gram sets.

Most texts are never shuffled, and most candidates are sent to only one tile. A skewed bucket is
neither truncated nor collected in one task: it is split into many tiles, verified in parallel.

Words are lowercased and whitespace-delimited. A text with fewer than n words is a single n-gram,
so it matches only the same word sequence. Null, empty and whitespace-only texts are duplicates of
each other. IDs may be null or duplicated, every row counts as a document, and empty input produces
no rows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.minhash import (
    Banding,
    shares_lsh_bucket,
    compute_jaccard_similarities,
    sketch,
    wording_digests,
)
from starloom.llm.sieve import split_by_bloom_filter
from starloom.llm.workers import make_text_udf, sanitized_text
from starloom.operators.components import connected_components
from starloom.operators.dedup import first_per_key
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchScope, materialize


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and partitioning settings for the Jaccard join.

    Attributes:
        n: Number of words per n-gram.
        threshold: Minimum similarity (inclusive) for two texts to match.
        recall: Probability of finding a pair exactly at the threshold; higher for closer pairs.
        max_hashes: Maximum number of MinHash values to compute per text.
        block_texts: Approximate maximum number of texts per block. Affects only task size.
        block_bytes: Approximate maximum bytes of text per block. Affects only task size.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 512
    block_bytes: int = 2**21

    @property
    def banding(self) -> Banding:
        """The LSH bands and rows per band that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def _compute_sketches(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``wording``, ``bands``, ``bytes`` and a unique ``node`` ID."""
    sketch_fn = partial(sketch, n=config.n, banding=config.banding)
    sketch_udf = make_text_udf(
        docs.sparkSession, sketch_fn, "wording binary, bands array<bigint>"
    )
    n_bytes = zeroifnull(octet_length("text")).alias("bytes")
    sketches = docs.select(
        "doc_id", n_bytes, sketch_udf(sanitized_text()).alias("sketch")
    )
    node_id = monotonically_increasing_id().alias("node")
    return materialize(sketches.select("doc_id", "bytes", "sketch.*", node_id))


def _group_by_text_digest(sketches: DataFrame) -> DataFrame:
    """Return each digest's row count (``copies``) and min ``doc_id``, ``node`` and ``bytes``."""
    min_aggs = (F.min(name).alias(name) for name in ("doc_id", "node", "bytes"))
    return materialize(
        sketches.groupBy("wording").agg(count("*").alias("copies"), *min_aggs)
    )


def _find_shared_buckets(sketches: DataFrame, text_groups: DataFrame) -> DataFrame:
    """Return distinct texts that share ``buckets``, with those buckets' min node as ``anchor``."""
    representatives = sketches.join(text_groups, "node", "left_semi")
    members = representatives.select("node", explode("bands").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), count("*").alias("members"))
        .filter("members > 1")
    )
    candidates, _ = split_by_bloom_filter(members, shared_buckets, "bucket")
    return (
        lookup_join(
            materialize(candidates), shared_buckets, "bucket", "inner", shuffle=True
        )
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.min("anchor").alias("anchor"))
        .join(text_groups, "node")
    )


def _assign_blocks(candidates: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Add a ``block`` ID derived from the anchor, salting anchors that exceed the block size."""
    block_fraction = greatest(
        col("bytes") / config.block_bytes, lit(1 / config.block_texts)
    )
    block_counts = candidates.groupBy("anchor").agg(
        ceil(F.sum(block_fraction)).alias("parts")
    )
    skewed_anchors = materialize(block_counts.filter("parts > 1"))
    block_id = xxhash64("anchor", zeroifnull(pmod(xxhash64("node"), "parts")))
    return lookup_join(candidates, skewed_anchors, "anchor").withColumn(
        "block", block_id
    )


def _text_digest(docs: DataFrame) -> Column:
    return make_text_udf(docs.sparkSession, wording_digests, "binary")(
        sanitized_text()
    ).alias("wording")


def _build_tiles(
    docs: DataFrame,
    sketches: DataFrame,
    text_groups: DataFrame,
    config: JaccardJoinConfig,
) -> GroupedData:
    """Group texts by tile, including only those that share a bucket with the paired block."""
    candidates = materialize(_find_shared_buckets(sketches, text_groups))
    candidates = materialize(_assign_blocks(candidates, config))
    members = candidates.select("node", "block", explode("buckets").alias("bucket"))
    blocks_by_bucket = members.groupBy("bucket").agg(
        collect_set("block").alias("blocks")
    )
    paired_blocks = (
        lookup_join(members, blocks_by_bucket, "bucket", "inner", shuffle=True)
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("blocks"))).alias("opposites"))
        .select("node", explode("opposites").alias("opposite"))
    )
    candidate_docs, _ = split_by_bloom_filter(docs, candidates, "doc_id")
    texts = first_per_key(
        candidate_docs.select(_text_digest(docs), sanitized_text().alias("text")),
        ["wording"],
    )
    return (
        candidates.join(texts.hint("merge"), "wording")
        .join(paired_blocks.hint("merge"), "node")
        .select(
            least("block", "opposite").alias("low"),
            greatest("block", "opposite").alias("high"),
            *("block", "node", "doc_id", "copies", "buckets", "text"),
        )
        .groupBy("low", "high")
    )


def _verify_candidates(
    tile: pa.Table, config: JaccardJoinConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each matching pair in the tile once, as its two row indices and its similarity."""
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    similarity = compute_jaccard_similarities(
        tile["text"].combine_chunks(), left, right, config.n
    )
    is_candidate = shares_lsh_bucket(tile["buckets"].combine_chunks(), left, right)
    is_match = is_candidate & (similarity >= config.threshold)
    rows, columns = np.nonzero(
        np.triu(is_match, 1) if tile["low"][0] == tile["high"][0] else is_match
    )
    return left[rows], right[columns], similarity[rows, columns]


def _list_edges(tile: pa.Table, config: JaccardJoinConfig) -> pa.Table:
    src, dst, similarity = _verify_candidates(tile, config)
    ids = tile["doc_id"]
    return pa.table(
        {"first": ids.take(src), "second": ids.take(dst), "jaccard": similarity}
    )


def _summarize_edges(tile: pa.Table, config: JaccardJoinConfig) -> pa.Table:
    """Return each matched text's count of matching documents and its component root in the tile.

    This preserves match counts and connectivity with one row per text instead of one per pair.
    """
    src, dst, _ = _verify_candidates(tile, config)
    endpoints = np.r_[src, dst]
    neighbours = np.r_[dst, src]
    match_counts = np.bincount(
        endpoints, tile["copies"].to_numpy()[neighbours], len(tile)
    ).astype(np.int64)
    nodes = tile["node"].to_numpy()
    roots = nodes.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, endpoints, roots[neighbours])
    return pa.table({"node": nodes, "neighbour": roots, "links": match_counts}).filter(
        match_counts > 0
    )


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct texts and a mapping from documents to representatives.

    Documents with the same word sequence are represented by their lowest ID. The pairs have
    ``left_id``, ``right_id`` and the exact ``jaccard`` similarity. The mapping has ``doc_id`` and
    ``representative_id`` for each input row.
    """
    sketches = _compute_sketches(docs, config)
    text_groups = _group_by_text_digest(sketches)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    edges = _build_tiles(docs, sketches, text_groups, config).applyInArrow(
        lambda tile: _list_edges(tile, config),
        f"first {id_type}, second {id_type}, jaccard double",
    )
    sorted_ids = array_sort(array("first", "second"))
    representatives = text_groups.select(
        "wording", col("doc_id").alias("representative_id")
    )
    return (
        edges.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        ),
        lookup_join(sketches, representatives, "wording").select(
            "doc_id", "representative_id"
        ),
    )


def _build_clusters(
    docs: DataFrame, sketches: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return digests that have duplicates or matches, with their cluster ``root`` and stats."""
    text_groups = _group_by_text_digest(sketches)
    edge_summaries = materialize(
        _build_tiles(docs, sketches, text_groups, config).applyInArrow(
            lambda tile: _summarize_edges(tile, config),
            "node bigint, neighbour bigint, links bigint",
        )
    )
    matched = materialize(
        text_groups.join(
            edge_summaries.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .filter("n_links > 0")
        .join(
            connected_components(edge_summaries.select("node", "neighbour")),
            "node",
            "left",
        )
        .withColumn("root", coalesce("root", "node"))
    )
    cluster_stats = matched.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    clusters = lookup_join(matched, cluster_stats, "root", "inner", shuffle=True)
    return clusters.select("wording", "root", "class_id", "class_size", "n_links")


def assign_similarity_clusters(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    ``n_links`` is the number of other documents similar to this one, including exact duplicates. A
    cluster is a connected component of the similarity graph, and ``class_id`` is its lowest ID.
    """
    with ScratchScope(docs.sparkSession) as scratch:
        sketches = _compute_sketches(docs, config)
        clusters = _build_clusters(docs, sketches, config)
        return scratch.keep(
            lookup_join(sketches, clusters, "wording", shuffle=True).select(
                "doc_id",
                coalesce("class_id", "doc_id").alias("class_id"),
                coalesce("class_size", lit(1)).alias("class_size"),
                zeroifnull("n_links").alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep each cluster's lowest-ID row (nulls last, ties broken by text), with all its columns."""
    with ScratchScope(docs.sparkSession) as scratch:
        sketches = _compute_sketches(docs, config)
        roots = scratch.keep(
            _build_clusters(docs, sketches, config).select("wording", "root")
        )
        matched_ids = scratch.keep(
            lookup_join(sketches, roots, "wording", "left_semi").select("doc_id")
        )
    candidates, unique_docs = split_by_bloom_filter(docs, matched_ids, "doc_id")
    packed = candidates.select(struct("*").alias("row"), _text_digest(docs))
    sort_cols = col("row.doc_id").asc_nulls_last(), "row.text"
    representatives = first_per_key(packed, ["wording"], *sort_cols).join(
        roots.hint("merge"), "wording", "left"
    )
    # The few Bloom filter false positives have no root, so key them by digest to keep them distinct.
    keyed = representatives.withColumn(
        "wording", when(col("root").isNull(), col("wording"))
    )
    return unique_docs.union(
        first_per_key(keyed, ["root", "wording"], *sort_cols).select("row.*")
    )
