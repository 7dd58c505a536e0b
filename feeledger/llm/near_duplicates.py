"""Near-duplicate document clustering using LSH over banded DartMinHash signatures.

Signatures only generate candidates; every edge is verified with exact weighted Jaccard similarity.

1. Documents with identical shingles are deduplicated to one representative.
2. Each member of an LSH bucket is compared with the bucket's lowest-ID member. This resolves a
   group of true duplicates of any size in linear time.
3. If a bucket still contains multiple clusters, the members outside its largest cluster are
   compared with all other members, so that no edge is missed.

Comparisons run in tiles (pairs of size-bounded document blocks), and each tile emits only a
spanning forest. No task has to hold an entire bucket, and candidate pairs are never materialized.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.arrays import (
    to_list_array,
    run_offsets,
    split_batches,
    rebatch_by_key,
)
from feeledger.llm.corpus import (
    deduplicate_by_id,
    readable,
    repartition_and_sort,
    staged,
)
from feeledger.llm.dart_minhash import (
    compute_band_keys,
    hash_occurrences,
    compute_signatures,
    weighted_jaccard,
    hash_shingles,
)
from feeledger.operators.components import connected_components
from feeledger.operators.joins import lookup

# Floating-point tolerance, so a similarity equal to the threshold passes in any summation order.
_TOLERANCE = 1e-9

# Probe blocks are numbered first. A tile pairs a probe block with a later block.
_ALL_TILES = """concat(
    array_compact(transform(sequence(0, least(block, probe_blocks)),
        lead -> if(lead < least(block, probe_blocks), (lead AS lead, block AS partner), NULL))),
    if(is_probe,
        transform(sequence(least(block + 1, blocks - 1), blocks - 1),
            partner -> (block AS lead, partner AS partner)),
        array()))"""
_ONE_TILE_PER_PROBE_BLOCK = """CASE
    WHEN is_probe THEN array((block AS lead, block + probe_blocks AS partner))
    WHEN block < 2 * probe_blocks THEN array((block - probe_blocks AS lead, block AS partner))
    END"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and for partitioning the comparisons.

    With 32 bands of 5, a pair at exactly 0.8 has a false negative rate of three in a million. The
    last three settings only affect performance: a block is capped at about ``block_documents`` or
    ``block_shingles``, whichever is reached first, and a group with more than ``crowd`` probes is
    reduced before the exhaustive comparison.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_documents: int = 256
    block_shingles: int = 500_000
    crowd: int = 4096

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's shingle digest, shingle count and LSH band keys."""
        for batch in split_batches(batches, limit=1 << 18):
            shingles = hash_shingles(batch["text"], self.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(shingles, self.bands * self.band_size), self.bands
            )
            row_indices = np.repeat(np.arange(len(batch)), self.bands)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(row.tobytes()) for row in shingles
                    ],
                    "size": shingles.lengths,
                    "buckets": to_list_array(
                        band_keys.ravel(), row_indices, len(batch)
                    ),
                }
            )

    def weigh(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per shingle occurrence, with its weight."""
        for batch in split_batches(batches):
            shingles = hash_shingles(batch["text"], self.shingle_words)
            hashes, weights = hash_occurrences(shingles)
            doc_ids = batch["doc_id"].take(shingles.rows)
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingle": hashes.view(np.int64), "weight": weights}
            )

    def link(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each tile's probes with all its documents and emit edges that merge clusters."""
        for batch in rebatch_by_key(split_batches(batches), "tile"):
            shingles = hash_shingles(batch["text"], self.shingle_words)
            is_probe = batch["leads"].to_numpy(zero_copy_only=False)
            old_roots = batch["root"].to_numpy()
            new_roots = old_roots.copy()
            for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
                tile = shingles.take(np.arange(start, end))
                roots = new_roots[start:end]
                for similarities in weighted_jaccard(
                    tile, np.flatnonzero(is_probe[start:end])
                ):
                    matched_roots = roots[similarities >= self.threshold - _TOLERANCE]
                    roots[np.isin(roots, matched_roots, kind="sort")] = (
                        matched_roots.min()
                    )
            yield pa.record_batch({"node": old_roots, "root": new_roots}).filter(
                old_roots != new_roots
            )


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the lowest ID in its connected component.

    Two texts are connected if the weighted Jaccard similarity of their shingles meets the
    threshold. Case and whitespace differences are ignored. All texts without words, including
    nulls, form one cluster. Input rows go through ``deduplicate_by_id``; other columns are not
    read. Texts are never truncated. Empty input returns no rows.
    """
    return _cluster_documents(deduplicate_by_id(docs), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each cluster's lowest-ID row, with all columns (see ``find_duplicate_clusters``)."""
    docs = deduplicate_by_id(docs)
    duplicates = staged(
        _cluster_documents(docs, config).filter("doc_id <> class_id").select("doc_id")
    )
    return docs.join(
        duplicates.hint("shuffle_hash"), docs.doc_id == duplicates.doc_id, "left_anti"
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), readable())
    sketches = staged(
        texts.mapInArrow(
            config.sketch, "doc_id long, digest binary, size long, buckets array<long>"
        )
    )
    members = staged(_find_candidate_buckets(sketches))
    candidate_ids = members.select("doc_id").distinct().hint("shuffle_hash")
    roots = _resolve_clusters(
        members, staged(texts.join(candidate_ids, "doc_id", "left_semi")), config
    )

    representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
    clusters = representatives.join(roots, "node", "left").selectExpr(
        "digest", "nvl(root, node) AS class_id"
    )
    return lookup(sketches, clusters, ["digest"]).select("doc_id", "class_id")


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the representatives in each multi-member bucket, with its lowest ID as ``pivot``."""
    members = (
        sketches.groupBy("digest", "size", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "size", F.explode("buckets").alias("bucket"))
    )
    id_bounds = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    return lookup(members, id_bounds.filter("pivot < last").drop("last"), ["bucket"])


def _resolve_clusters(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``root`` of each ``node`` that is not the lowest ID in its cluster."""
    pivot_groups = members.selectExpr(
        "pivot AS circle",
        "doc_id",
        "size",
        "doc_id AS root",
        "doc_id = pivot AS is_probe",
    )
    roots = connected_components(
        _find_duplicate_edges(pivot_groups.distinct(), texts, config, _ALL_TILES)
    )

    prev_skewed_probes = math.inf
    for seed in count():
        groups = staged(_find_unresolved_groups(members, roots, config))
        if groups.isEmpty():
            return roots
        probe_counts = groups.filter("is_probe").groupBy("circle").count()
        skewed_probes = (
            probe_counts.filter(F.col("count") > config.crowd)
            .agg(F.sum("count"))
            .first()[0]
        )
        if not skewed_probes or skewed_probes > 0.75 * prev_skewed_probes:
            break
        # Comparing against one block of the largest cluster resolves many of a skewed group's
        # probes in linear time.
        edges = _find_duplicate_edges(
            groups, texts, config, _ONE_TILE_PER_PROBE_BLOCK, seed
        )
        roots = connected_components(roots.union(edges))
        prev_skewed_probes = skewed_probes

    if skewed_probes:
        groups = staged(_prune_candidates(groups, texts, config))
    edges = staged(_find_duplicate_edges(groups, texts, config, _ALL_TILES))
    return roots if edges.isEmpty() else connected_components(roots.union(edges))


def _find_unresolved_groups(
    members: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find buckets with multiple clusters and mark members outside the largest one as probes.

    To avoid repeating comparisons across bands, buckets with identical members are merged into one
    group (the ``circle`` column), as are large buckets that share the same largest cluster.
    """
    clustered = lookup(
        members, roots.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    clustered = clustered.withColumn("root", F.coalesce("root", "doc_id"))
    is_large = f"sum(members) > {config.block_documents}"
    unresolved_buckets = (
        clustered.groupBy("bucket", "root")
        .agg(
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("doc_id")).alias("digest"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("count(*) AS classes"),
            F.expr("max_by(root, (members, root)) AS largest"),
            F.expr(f"if({is_large}, NULL, bit_xor(digest)) AS digest"),
        )
        .filter("classes > 1")
    )
    return (
        lookup(clustered, unresolved_buckets, ["bucket"])
        .selectExpr(
            "xxhash64(largest, digest) AS circle",
            "doc_id",
            "size",
            "root",
            "root <> largest AS is_probe",
        )
        .distinct()
    )


def _prune_candidates(
    groups: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop documents whose total overlap with all other candidates is too low for any match.

    Such documents make up most of a skewed group whose members only share boilerplate.
    """
    shingles = texts.join(groups, "doc_id", "left_semi").mapInArrow(
        config.weigh, "doc_id long, shingle long, weight double"
    )
    unshared_weights = (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("doc_id", "weight")),
        )
        .filter("holders = 1")
        .select("doc_id", "weight")
    )
    allowance = shingles.select(
        "doc_id", F.col("weight") * (config.threshold - _TOLERANCE - 1)
    )
    excess = (
        unshared_weights.union(allowance)
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("excess"))
    )
    return groups.join(excess.filter("excess > 0"), "doc_id", "left_anti")


def _find_duplicate_edges(
    groups: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tiles_sql: str,
    seed: int = 0,
) -> DataFrame:
    """Hash each group into blocks, compare the selected tiles and return edges between clusters."""
    block_fraction_sql = (
        f"greatest(size / {config.block_shingles}, 1 / {config.block_documents})"
    )
    block_count_sql = (
        f"nvl(ceil(sum(least({block_fraction_sql}, 1)) FILTER (WHERE {{}})), 0)"
    )
    block_counts = groups.groupBy("circle").agg(
        F.expr(block_count_sql.format("is_probe")).alias("probe_blocks"),
        F.expr(block_count_sql.format("NOT is_probe")).alias("other_blocks"),
    )
    block_index_sql = (
        f"pmod(xxhash64(doc_id, {seed}), if(is_probe, probe_blocks, other_blocks))"
    )
    tile_assignments = (
        lookup(groups, block_counts, ["circle"])
        .withColumn(
            "block", F.expr(f"{block_index_sql} + if(is_probe, 0, probe_blocks)")
        )
        .withColumn("blocks", F.expr("probe_blocks + other_blocks"))
        .select("circle", "doc_id", "root", "block", F.inline(F.expr(tiles_sql)))
        .selectExpr(
            "doc_id",
            "root",
            "xxhash64(circle, lead, partner) AS tile",
            "lead = block AS leads",
        )
    )
    tiled = repartition_and_sort(lookup(tile_assignments, texts, ["doc_id"]), "tile")
    return tiled.mapInArrow(config.link, "node long, root long")
