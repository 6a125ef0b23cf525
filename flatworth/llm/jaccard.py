"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations (Wang et al., SIGMOD 2016).

1. Prune documents that have too many unique shingles (found in no other document) to match. Deduplicate equal sets.
2. Sort each set's shingles by ascending frequency and generate signatures from a prefix: single shingles where
   they are rare, and pairs or triples where they are frequent. Matching sets always share a signature.
3. Merge equivalent sets, which differ only in their unique shingles, such as pages generated from one template.
4. Verify the candidate pairs that share a signature (see ``links``) and compute connected components of the matches.

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    run_offsets,
    to_list_array,
)
from flatworth.llm.columns import unique_column_name, sanitize_text
from flatworth.llm.components import connected_components
from flatworth.llm.links import LinkSearch
from flatworth.llm.piles import DuplicateGroups
from flatworth.llm.shingles import min_overlap, prefix_signatures, shingle_sets
from flatworth.llm.tasks import (
    ScratchSpace,
    map_batches,
    map_numbered_groups,
    map_group_batches,
)

_TEXT_BYTES_PER_BUCKET = 8 << 20
# Sentinel owner for a shingle that occurs in multiple documents.
_SHARED_OWNER = 0


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_weight: int = 1 << 19,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    A document's shingles are the distinct ``shingle_words``-word n-grams of its full ``text``, with A-Z
    lower-cased; a shorter text is one shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component, and ``n_links`` counts
    direct links, including exact duplicates. A task verifies about twice ``block_weight`` shingles at a time.

    A text that is null or has no words has no shingles or links. Rows with the same id and text count as one document,
    rows that share only the id are separate documents, and rows with a null id are dropped. Other columns are ignored.
    """
    return _similarity_join(
        DuplicateGroups(docs), shingle_words, threshold, block_weight, count_links=True
    ).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_weight: int = 1 << 19,
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Links are not counted, which avoids most comparisons within a large cluster of near duplicates.

    Rows with the same id and text are deduplicated. All other rows with a null id or no words are kept.
    """
    join_key = unique_column_name(docs, "row_key")
    duplicate_groups = DuplicateGroups(docs)
    duplicates = _similarity_join(
        duplicate_groups, shingle_words, threshold, block_weight, count_links=False
    ).filter("doc_id != component_id")
    keyed_docs = duplicate_groups.merged().withColumn(
        join_key, F.struct(F.col("doc_id").cast("long").alias("doc_id"), _row_key())
    )
    duplicate_keys = duplicates.select(F.struct("doc_id", "row_key").alias(join_key))
    return (
        keyed_docs.join(duplicate_keys.hint("shuffle_hash"), join_key, "left_anti")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), sanitize_text()).alias("row_key")


def _similarity_join(
    duplicate_groups: DuplicateGroups,
    shingle_words: int,
    threshold: float,
    block_weight: int,
    count_links: bool,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold lies above 0 and up to 1."
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    docs = duplicate_groups.merged().filter("doc_id IS NOT NULL")
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), _row_key()
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        unique_counts = scratch.materialize(
            _count_unique_shingles(
                texts, duplicate_groups.total_bytes, shingle_words, similarity
            )
        )
        doc_sets = scratch.materialize(
            _build_candidate_sets(texts, unique_counts, shingle_words, similarity)
        )
        sets = scratch.materialize(_deduplicate_sets(doc_sets))
        set_signatures = scratch.materialize(
            _compute_signatures(sets, similarity, scratch)
        )
        merged_sets = scratch.materialize(_merge_equivalent_sets(set_signatures))
        search = LinkSearch(similarity, block_weight, scratch)
        links = (
            search.all_links(merged_sets)
            if count_links
            else search.spanning_links(merged_sets)
        )
        components = _assign_component_ids(
            sets,
            _resolve_set_components(
                set_signatures, merged_sets, links, similarity, scratch
            ),
            scratch,
        )
        result = _join_document_components(doc_sets, components)
        return ScratchSpace(docs.sparkSession).materialize(
            result if count_links else result.drop("n_links")
        )


def _count_unique_shingles(
    texts: DataFrame, text_bytes: int, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Compute a lower bound on the number of shingles unique to each document.

    Unique shingles sort first by frequency and match nothing, so a prefix made up of them rules out all links.
    A lower bound is enough to prove this, so only the low end of the hash range needs to be shuffled.
    """
    hash_fraction = min(2 * (1 - similarity) + Fraction(1, 20), 1)
    max_hash = np.uint64(int(hash_fraction * (2**64 - 1)))
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        math.ceil(text_bytes * hash_fraction / _TEXT_BYTES_PER_BUCKET), parallelism
    )

    def bucket_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, shingles = shingle_sets(batch["text"], shingle_words)
        in_range = shingles <= max_hash
        owners = np.repeat(batch["row_key"].to_numpy(), np.diff(offsets))[in_range]
        # Hashes are truncated to 32 bits within a bucket. A collision can only make a unique shingle look shared.
        keys = ((shingles[in_range] >> 32) % np.uint64(n_buckets) << 32) | (
            shingles[in_range] & 0xFFFFFFFF
        )
        keys, owners = _deduplicate_keys(keys, owners)
        bucket_offsets = run_offsets(keys >> 32)
        list_columns = {
            "keys": to_list_array(bucket_offsets, keys.astype(np.int32)),
            "owners": to_list_array(bucket_offsets, owners),
        }
        return pa.record_batch(
            {
                "bucket": (keys[bucket_offsets[:-1]] >> 32).astype(np.int32),
                **list_columns,
            }
        )

    def find_unique_shingle_owners(bucket: pa.RecordBatch) -> pa.RecordBatch:
        _, owners = _deduplicate_keys(
            from_list_array(bucket["keys"])[1], from_list_array(bucket["owners"])[1]
        )
        return pa.record_batch({"row_key": owners[owners != _SHARED_OWNER]})

    buckets = map_batches(
        texts, bucket_shingles, "bucket int, keys array<int>, owners array<long>"
    )
    owners = map_numbered_groups(
        buckets, "bucket", n_buckets, find_unique_shingle_owners, "row_key long"
    )
    return owners.groupBy("row_key").agg(F.count("*").alias("n_private"))


def _deduplicate_keys(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and owners (``_SHARED_OWNER`` if repeated), so a batch emits a hot key only once."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    first_indices = order[offsets[:-1]]
    return keys[first_indices], np.where(
        np.diff(offsets) == 1, owners[first_indices], _SHARED_OWNER
    )


def _build_candidate_sets(
    texts: DataFrame, unique_counts: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return each document's set size, plus the set and its digest unless it has too many unique shingles to match."""

    def build_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, shingles = shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        n_unique = batch["n_private"].fill_null(0).to_numpy()
        is_candidate = (sizes > 0) & (
            sizes - n_unique >= min_overlap(sizes, similarity)
        )
        digests = [
            _digest(doc_shingles) if keep else None
            for keep, doc_shingles in zip(
                is_candidate, np.split(shingles, offsets[1:-1])
            )
        ]
        sets = to_list_array(
            lengths_to_offsets(sizes * is_candidate),
            shingles[np.repeat(is_candidate, sizes)].view(np.int64),
        )
        columns = [
            batch["doc_id"],
            batch["row_key"],
            sizes,
            pa.array(digests, pa.binary()),
            sets,
        ]
        return pa.record_batch(
            columns, ["doc_id", "row_key", "size", "digest", "shingles"]
        )

    texts_with_counts = texts.join(
        unique_counts.hint("shuffle_hash"), "row_key", "left"
    ).dropDuplicates(["row_key", "doc_id"])
    return map_batches(
        texts_with_counts,
        build_sets,
        "doc_id long, row_key long, size long, digest binary, shingles array<long>",
    )


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    first_values = F.first("size").alias("size"), F.first("shingles").alias("shingles")
    sets = doc_sets.filter("digest IS NOT NULL").groupBy("digest")
    sets = sets.agg(
        *first_values, F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _compute_signatures(
    sets: DataFrame, similarity: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Compute each set's signatures, shared shingles, their ``digest`` and an ``anchor``; drop sets with no signatures.

    The anchor is a blocking key: the MinHash of a set's more frequent shingles, which similar sets tend to share.
    """
    tokens = sets.select(
        "set_id", "size", "copies", F.explode("shingles").alias("shingle")
    )
    frequencies = scratch.materialize(
        tokens.groupBy("shingle").count().filter("count > 1")
    )

    def compute_batch_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        set_ids, sizes, shingles, counts = (
            batch[name].to_numpy() for name in ("set_id", "size", "shingle", "count")
        )
        offsets = run_offsets(set_ids)
        signatures = []
        digests = []
        anchors = []
        for start, end in pairwise(offsets.tolist()):
            order = start + np.lexsort((shingles[start:end], counts[start:end]))
            sorted_shingles = shingles[order]
            sorted_counts = counts[order]
            signatures.append(
                prefix_signatures(
                    sorted_shingles, sorted_counts, int(sizes[start]), similarity
                )
            )
            digests.append(_digest(sorted_shingles))
            anchors.append(
                sorted_shingles[
                    2 * sorted_counts > sorted_counts[len(sorted_shingles) // 2]
                ].min()
            )
        columns = {
            name: batch[name].take(offsets[:-1])
            for name in ("set_id", "size", "copies")
        }
        columns |= {
            "digest": digests,
            "anchor": anchors,
            "shingles": to_list_array(offsets, shingles),
        }
        columns["signatures"] = pa.array(signatures, pa.list_(pa.int64()))
        return pa.record_batch(columns).filter(
            pa.array([len(row_signatures) > 0 for row_signatures in signatures])
        )

    array_fields = "shingles array<long>, signatures array<long>"
    schema = f"set_id long, size long, copies long, digest binary, anchor long, {array_fields}"
    return map_group_batches(
        tokens.join(frequencies, "shingle"), "set_id", compute_batch_signatures, schema
    )


def _merge_equivalent_sets(set_signatures: DataFrame) -> DataFrame:
    """Merge sets with the same size and shared shingles into one row, since they link to the same other sets."""
    first_values = (
        F.first(name).alias(name) for name in ("anchor", "shingles", "signatures")
    )
    aggregates = F.min("set_id").alias("set_id"), F.sum("copies").alias("copies")
    return set_signatures.groupBy("digest", "size").agg(*first_values, *aggregates)


def _resolve_set_components(
    set_signatures: DataFrame,
    merged_sets: DataFrame,
    links: DataFrame,
    similarity: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each linked set's component ``root`` and ``links``, the number of documents it matches in other sets."""
    roots = connected_components(
        links.select("set_id", "root"), scratch
    ).withColumnRenamed("node", "set_id")
    external_counts = links.groupBy("set_id").agg(F.sum("links").alias("outward"))
    overlap = F.size("shingles").cast("long")
    members_match = (
        overlap * similarity.denominator
        >= (2 * F.col("size") - overlap) * similarity.numerator
    )
    linked_sets = merged_sets.join(external_counts, "set_id", "left").filter(
        members_match | F.isnotnull("outward")
    )
    internal_count = F.when(members_match, F.col("copies")).alias("inward")
    root = F.coalesce("root", "set_id").alias("root")
    linked_sets = scratch.materialize(
        linked_sets.join(roots, "set_id", "left").select(
            "digest", "size", "outward", internal_count, root
        )
    )
    links_expr = "coalesce(outward, 0) + coalesce(inward - copies, 0) AS links"
    return set_signatures.join(linked_sets, ["digest", "size"]).selectExpr(
        "set_id", "root", links_expr
    )


def _assign_component_ids(
    sets: DataFrame, linked_sets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    n_links_expr = "coalesce(links, 0) + copies - 1 AS n_links"
    sets_with_roots = sets.join(linked_sets, "set_id", "left")
    sets_with_roots = scratch.materialize(
        sets_with_roots.selectExpr(
            "digest", "first_id", "coalesce(root, set_id) AS root", n_links_expr
        )
    )
    component_ids = scratch.materialize(
        sets_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return scratch.materialize(
        sets_with_roots.join(component_ids, "root").select(
            "digest", "component_id", "n_links"
        )
    )


def _join_document_components(doc_sets: DataFrame, components: DataFrame) -> DataFrame:
    doc_sets = doc_sets.withColumnRenamed("size", "n_shingles").drop("shingles")
    singletons = doc_sets.filter("digest IS NULL").withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
    )
    result = doc_sets.join(components, "digest").unionByName(singletons)
    return result.select("doc_id", "n_shingles", "component_id", "n_links", "row_key")
