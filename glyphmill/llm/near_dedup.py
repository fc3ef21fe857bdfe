"""Cluster near-duplicate documents using MinHash LSH, odd sketches and exact verification.

1. A single pass over the texts stores each document's band keys and odd sketch. Documents with
   identical shingle sets are then represented by the one with the smallest id.
2. Documents that share a band are compared by their 128-byte sketches. Matching pairs are connected
   into candidate clusters, so random band collisions cannot inflate a cluster.
3. Only candidate texts are shuffled, once each, and every edge is verified on full shingle sets.

Neither comparison step materializes candidate pairs; see ``components.link_within_groups``.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.batches import as_lists, as_matrix
from glyphmill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    split_text_batches,
)
from glyphmill.llm.components import (
    LinkPredicate,
    connected_components,
    link_within_groups,
)
from glyphmill.llm.corpus import (
    Batches,
    prepare_join_side,
    map_batches,
    select_texts,
    exclude_documents,
)
from glyphmill.llm.minhash import (
    SKETCH_BITS,
    SimilarityConfig,
    estimate_similarity,
    minhash_samples,
    odd_sketches,
)
from glyphmill.sources.scratch import materialize

# Large groups are split into blocks of about this many documents, or fewer if their texts are
# longer than DOCUMENT_BYTES.
BLOCK_DOCUMENTS = 1024
DOCUMENT_BYTES = 4096


def group_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Lowercasing is ASCII-only and the similarity threshold is inclusive. Null and empty texts have
    no shingles and never match. Duplicate rows produce duplicate results, and rows with a null id
    are dropped. Other columns are ignored, and empty input produces no rows.
    """
    texts = select_texts(docs)
    schema = (
        "doc_id long, n_shingles long, n_bytes int, digest binary, bands array<long>"
    )
    sketches_df = materialize(
        map_batches(
            texts, partial(_compute_sketches, resemblance), f"{schema}, sketch binary"
        )
    )
    non_empty_df = sketches_df.filter("n_shingles > 0")
    digest_groups = non_empty_df.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    duplicate_digests = prepare_join_side(digest_groups.filter("n > 1"), 64)
    duplicates = non_empty_df.join(duplicate_digests, "digest").filter(
        "doc_id != original"
    )
    duplicates = prepare_join_side(
        duplicates.groupBy("doc_id").agg(F.min("original").alias("original"))
    )

    buckets = non_empty_df.join(duplicates, "doc_id", "left_anti").select(
        F.explode("bands").alias("group"), "doc_id", F.lit(1).alias("weight")
    )
    candidate_edges = link_within_groups(
        buckets,
        non_empty_df.select("doc_id", "sketch"),
        partial(_build_sketch_predicate, resemblance),
        block_documents,
    )
    verified_edges = link_within_groups(
        _component_members(candidate_edges, non_empty_df),
        texts,
        partial(_build_jaccard_predicate, resemblance),
        block_documents * DOCUMENT_BYTES,
    )
    components = connected_components(verified_edges).withColumnRenamed(
        "doc_id", "original"
    )
    return (
        sketches_df.join(duplicates, "doc_id", "left")
        .withColumn("original", F.coalesce("original", "doc_id"))
        .join(components, "original", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, original) AS component_id"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each ``group_near_duplicates`` cluster."""
    clusters = group_near_duplicates(docs, resemblance)
    flags_df = clusters.groupBy("doc_id").agg(
        F.expr("every(doc_id = component_id) AS kept"),
        F.expr("count(*) > 1 AS repeated"),
    )
    duplicate_ids = materialize(flags_df.filter("repeated OR NOT kept"))
    unique_docs = exclude_documents(docs, duplicate_ids)
    repeated_canonical_ids = duplicate_ids.filter("kept")
    if repeated_canonical_ids.count() == 0:
        return unique_docs
    repeated_docs = docs.join(repeated_canonical_ids, "doc_id", "left_semi")
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id"]))


def _component_members(edges: DataFrame, sketches_df: DataFrame) -> DataFrame:
    """Return linked documents with their component id as ``group``, weighted by text length."""
    non_roots = connected_components(edges).toDF("doc_id", "group")
    members = non_roots.union(non_roots.select("group", "group").distinct())
    weight = F.greatest("n_bytes", F.lit(DOCUMENT_BYTES)).alias("weight")
    return materialize(members.join(sketches_df.select("doc_id", weight), "doc_id"))


def _compute_sketches(resemblance: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, 1 << 21):
        sets = resemblance.shingle_sets(batch["text"])
        signatures = minhash_samples(sets)
        bounds = pairwise(sets.offsets.tolist())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(sets.offsets),
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
                "digest": [
                    xxhash.xxh3_128_digest(sets.values[start:end])
                    for start, end in bounds
                ],
                "bands": as_lists(resemblance.band_keys(signatures)),
                "sketch": [sketch.tobytes() for sketch in odd_sketches(signatures)],
            }
        )


def _build_sketch_predicate(
    resemblance: SimilarityConfig, batch: pa.RecordBatch
) -> LinkPredicate:
    return _build_candidate_predicate(
        resemblance, as_matrix(batch["sketch"], SKETCH_BITS // 8).view(np.uint64)
    )


def _build_candidate_predicate(
    resemblance: SimilarityConfig, sketches: np.ndarray
) -> LinkPredicate:
    threshold = resemblance.lowest_estimate
    return (
        lambda row, others: estimate_similarity(sketches[row], sketches[others])
        >= threshold
    )


def _build_jaccard_predicate(
    resemblance: SimilarityConfig, batch: pa.RecordBatch
) -> LinkPredicate:
    """Build a predicate that prefilters pairs by sketch, then checks exact Jaccard similarity."""
    sets = resemblance.shingle_sets(batch["text"])
    is_candidate = _build_candidate_predicate(
        resemblance, odd_sketches(minhash_samples(sets))
    )
    shingles = np.unique(sets.values, return_inverse=True)[1].astype(np.int32)
    sizes = np.diff(sets.offsets)
    in_row = np.zeros(len(shingles), bool)

    def is_near_duplicate(row: int, others: np.ndarray) -> np.ndarray:
        matches = is_candidate(row, others)
        others = others[matches]
        row_shingles = shingles[sets.offsets[row] : sets.offsets[row + 1]]
        in_row[row_shingles] = True
        is_shared = in_row[shingles[concat_ranges(sets.offsets[others], sizes[others])]]
        in_row[row_shingles] = False
        intersection = row_sums(is_shared, lengths_to_offsets(sizes[others]), np.int64)
        union = sizes[row] + sizes[others] - intersection
        matches[matches] = (intersection > 0) & (
            100 * intersection >= resemblance.min_percent * union
        )
        return matches

    return is_near_duplicate
