"""Remove repeated passages using a sparse, word-level suffix array.

Every window of ``min_words`` words has a minimiser: its half-window n-gram with the lowest hash. Identical windows
have the same minimiser, so only suffixes that start at a minimiser are indexed (about one in fourteen).

1. Bucket suffixes by their head (the minimiser's words). Single-suffix buckets contain no repeats and are dropped.
2. Extract the context around each remaining head. Sort each bucket, compare adjacent suffixes and extend the
   matches in both directions to determine exactly which windows are identical.
3. Oversized buckets are salted into partitions that are sorted separately. The first occurrences from each
   partition are then compared by fingerprint, so repeats across partitions are still found.

Words are compared by 32-bit hashes and heads by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatworth.llm import arrays
from flatworth.llm.columns import unique_column_name, sanitize_text
from flatworth.llm.piles import DuplicateGroups
from flatworth.llm.tasks import (
    Batches,
    ScratchSpace,
    batch_udf,
    map_batches,
    map_group_batches,
)
from flatworth.llm.words import WordOffsets, ngram_hashes

# Documents are keyed by id and text hash; the hash distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "version"]
_SUFFIX_BATCH_SIZE = 32_768
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, bucket_rows: int = 1_000
) -> DataFrame:
    """Remove repeated passages of at least ``min_words`` words from ``text``, keeping the first occurrence.

    Occurrences are ordered by ``doc_id``, then by position in the text. Matching is case-sensitive and ignores
    whitespace between words. Adds or replaces ``n_removed_words`` and ``removed_spans`` (code point offsets into
    the original text, end exclusive, including trailing whitespace). All other columns and all rows are preserved,
    even if the resulting text is empty.

    Null, empty and shorter texts are unchanged, as are rows with a null id. Rows with the same id and text are
    treated as one document and get the same result. Different texts that share an id are ordered by their hash.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words.")
    shape = _WindowShape(min_words)
    spark = docs.sparkSession
    key_exprs = F.col("doc_id").cast("long").alias("doc_id"), F.hash(
        sanitize_text()
    ).alias("version")
    texts = (
        DuplicateGroups(docs)
        .merged()
        .filter("doc_id IS NOT NULL")
        .select(*key_exprs, sanitize_text().alias("text"))
    )
    with ScratchSpace(spark) as scratch:
        candidates = scratch.materialize(
            _find_candidate_suffixes(texts, shape, bucket_rows, scratch)
        )
        candidate_texts = texts.join(
            candidates.hint("shuffle_hash"), _DOCUMENT_KEY
        ).dropDuplicates(_DOCUMENT_KEY)
        matches = scratch.materialize(_compare_suffixes(candidate_texts, shape))
        cuts = ScratchSpace(spark).materialize(_collect_removal_spans(matches, shape))

    join_key = unique_column_name(docs, "document")
    result_col = unique_column_name(docs, "outcome")
    cuts = cuts.select(
        F.struct(*_DOCUMENT_KEY).alias(join_key), F.col("cuts").alias(result_col)
    )
    docs = docs.withColumn(join_key, F.struct(*key_exprs)).join(
        cuts.hint("shuffle_hash"), join_key, "left"
    )
    remove_udf = batch_udf(
        spark,
        lambda: _remove_spans,
        f"struct<text: string, n_words: long, spans: {_SPANS_TYPE}>",
    )
    # Only send a text to the Python workers if it has spans to remove.
    docs = docs.withColumn(
        result_col,
        remove_udf(
            F.when(F.col(result_col).isNotNull(), sanitize_text()), F.col(result_col)
        ),
    )
    return docs.withColumns(_result_columns(F.col(result_col))).drop(
        join_key, result_col
    )


def _result_columns(result: Column) -> dict[str, Column]:
    text = F.when(result.n_words > 0, result.text).otherwise(F.col("text"))
    return {
        "text": text,
        "n_removed_words": result.n_words,
        "removed_spans": result.spans,
    }


@dataclass(frozen=True)
class _WindowShape:
    """Window layout: ``lead`` words, the head, then ``slack - lead`` words, where ``0 <= lead <= slack``."""

    window: int

    @property
    def head(self) -> int:
        return self.window // 2

    @property
    def slack(self) -> int:
        return self.window - self.head


def _find_candidate_suffixes(
    texts: DataFrame, shape: _WindowShape, bucket_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each document's minimiser suffixes whose head occurs more than once in the corpus.

    Each element of ``wanted`` packs a suffix's position into the high 32 bits and its bucket's partition count
    into the low 32 bits.
    """

    def extract_suffixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        minimisers = _MinimiserSuffixes(batch["text"], shape)
        key_columns = {name: batch[name].take(minimisers.row) for name in _DOCUMENT_KEY}
        return pa.record_batch(
            key_columns | {"position": minimisers.position, "head": minimisers.head}
        )

    suffixes = scratch.materialize(
        map_batches(
            texts, extract_suffixes, "doc_id long, version int, position int, head long"
        )
    )
    buckets = scratch.materialize(suffixes.groupBy("head").count().filter("count > 1"))
    # For very large buckets, partition size and partition count both grow as the square root of the bucket size.
    n_parts = F.ceil(F.col("count") / F.greatest(F.sqrt("count"), F.lit(bucket_rows)))
    candidates = (
        suffixes.join(buckets, "head")
        .repartition(*_DOCUMENT_KEY)
        .dropDuplicates([*_DOCUMENT_KEY, "position"])
    )
    packed = F.shiftleft(F.col("position").cast("long"), 32) + n_parts
    return candidates.groupBy(_DOCUMENT_KEY).agg(F.collect_list(packed).alias("wanted"))


class _MinimiserSuffixes:
    """Suffixes that start at minimisers in a batch of texts. ``at`` is the word offset within the whole batch.

    The windows that select a suffix start between ``least_lead`` and ``most_lead`` words before it.
    """

    def __init__(self, texts: pa.Array, shape: _WindowShape):
        words = WordOffsets(texts)
        self.word_bounds = words.bounds
        self.word_hashes = words.hashes()
        heads = ngram_hashes(self.word_hashes, shape.head)
        # Store the position in the low 32 bits so that the sliding-window minimum picks the leftmost hash on ties.
        keys = heads >> 32 << 32 | np.arange(len(heads), dtype=np.uint64)
        width = 1
        while width <= shape.slack:
            step = min(width, shape.slack + 1 - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        window_starts = arrays.concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - shape.window + 1, 0)
        )
        minimiser_offsets = (keys[window_starts] & 0xFFFFFFFF).astype(np.int64)
        runs = arrays.run_offsets(minimiser_offsets)
        self.at = minimiser_offsets[runs[:-1]]
        self.row = np.searchsorted(words.bounds, self.at, "right") - 1
        self.position = (self.at - words.bounds[self.row]).astype(np.int32)
        self.least_lead = (self.at - window_starts[runs[1:] - 1]).astype(np.int32)
        self.most_lead = (self.at - window_starts[runs[:-1]]).astype(np.int32)
        self.head = heads[self.at].view(np.int64)


def _compare_suffixes(texts: DataFrame, shape: _WindowShape) -> DataFrame:
    """Return repeated word spans, plus each window's first occurrence in every partition of a split bucket.

    Only the first occurrences have a non-null ``fingerprint``.
    """
    suffixes = texts.mapInArrow(
        lambda batches: (
            contexts
            for batch in batches
            for contexts in _extract_suffix_contexts(batch, shape)
        ),
        "doc_id long, version int, position int, least_lead int, most_lead int, head long, "
        "part long, is_split boolean, context binary",
    )
    schema = "doc_id long, version int, start int, end int, fingerprint long"
    return map_group_batches(
        suffixes, "part", lambda batch: _find_repeats(batch, shape), schema
    )


def _extract_suffix_contexts(batch: pa.RecordBatch, shape: _WindowShape) -> Batches:
    """Yield candidate suffixes with the left and right context their windows cover, ordered outwards from the head."""
    minimisers = _MinimiserSuffixes(batch["text"], shape)
    offsets = np.arange(shape.slack)
    hashes = minimisers.word_hashes.astype(np.uint32)
    bounds, packed = arrays.from_list_array(batch["wanted"])
    indices = np.searchsorted(
        minimisers.at,
        np.repeat(minimisers.word_bounds[:-1], np.diff(bounds)) + (packed >> 32),
    )
    for start in range(0, len(packed), _SUFFIX_BATCH_SIZE):
        chunk, n_parts = (
            values[start : start + _SUFFIX_BATCH_SIZE]
            for values in (indices, packed & 0xFFFFFFFF)
        )
        columns = {
            name: batch[name].to_numpy()[minimisers.row[chunk]]
            for name in _DOCUMENT_KEY
        }
        columns |= {
            name: getattr(minimisers, name)[chunk]
            for name in ("position", "least_lead", "most_lead", "head")
        }
        salt = arrays.mix64(
            arrays.mix64(columns["doc_id"].view(np.uint64))
            + columns["position"].astype(np.uint64)
        )
        columns |= {
            "part": columns["head"] + salt.view(np.int64) % n_parts,
            "is_split": n_parts > 1,
        }

        head_starts = minimisers.at[chunk, None]
        left = hashes.take(head_starts - 1 - offsets, mode="clip") * (
            offsets < columns["most_lead"][:, None]
        )
        right = hashes.take(head_starts + shape.head + offsets, mode="clip") * (
            offsets[::-1] >= columns["least_lead"][:, None]
        )
        context = arrays.to_string_array(
            np.arange(len(chunk) + 1) * 8 * shape.slack,
            np.hstack([left, right]).ravel(),
        )
        yield pa.record_batch(columns | {"context": context.view(pa.binary())})


def _find_repeats(suffixes: pa.RecordBatch, shape: _WindowShape) -> pa.RecordBatch:
    suffixes = suffixes.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEY, "position")]
    )
    position, min_lead, max_lead, head, part, is_split = (
        suffixes[name].to_numpy(zero_copy_only=False)
        for name in ("position", "least_lead", "most_lead", "head", "part", "is_split")
    )
    context = (
        arrays.from_string_array(suffixes["context"])[1]
        .view(np.uint32)
        .reshape(len(suffixes), 2, shape.slack)
    )
    left = _SortedSuffixes(part, context[:, 0])
    right = _SortedSuffixes(part, context[:, 1])
    multipliers = arrays.mix64(np.arange(1, shape.slack + 1, dtype=np.uint64))

    # All of a suffix's windows contain its head, so its duplicate windows merge into a single span.
    min_dup_lead = np.full(len(suffixes), shape.slack)
    max_dup_lead = np.full(len(suffixes), -1)
    first_occurrences = []
    for lead in range(shape.slack + 1):
        rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        window_keys = (
            left.classes(lead)[rows] * len(suffixes)
            + right.classes(shape.slack - lead)[rows]
        )
        _, first_indices = np.unique(window_keys, return_index=True)
        dup_rows = np.delete(rows, first_indices)
        min_dup_lead[dup_rows], max_dup_lead[dup_rows] = (
            np.minimum(min_dup_lead[dup_rows], lead),
            lead,
        )

        rows = rows[first_indices][is_split[rows[first_indices]]]
        window_context = np.hstack(
            [context[rows, 0, :lead], context[rows, 1, : shape.slack - lead]]
        )
        fingerprints = (
            (window_context * multipliers).sum(axis=1).view(np.int64)
            + head[rows]
            + lead
        )
        first_occurrences.append(
            _build_span_batch(
                suffixes,
                rows,
                position[rows] - lead,
                shape.window,
                pa.array(fingerprints),
            )
        )
    rows = np.flatnonzero(max_dup_lead >= 0)
    starts = (position - max_dup_lead)[rows]
    lengths = (max_dup_lead - min_dup_lead)[rows] + shape.window
    return pa.concat_batches(
        [
            _build_span_batch(
                suffixes, rows, starts, lengths, pa.nulls(len(rows), pa.int64())
            ),
            *first_occurrences,
        ]
    )


def _build_span_batch(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    fingerprints: pa.Array,
) -> pa.RecordBatch:
    key_columns = {name: suffixes[name].take(rows) for name in _DOCUMENT_KEY}
    span_columns = {
        "start": starts.astype(np.int32),
        "end": (starts + lengths).astype(np.int32),
    }
    return pa.record_batch(key_columns | span_columns | {"fingerprint": fingerprints})


class _SortedSuffixes:
    """Suffixes sorted by left or right context, with the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, part: np.ndarray, words: np.ndarray):
        keys = np.hstack([part.view(np.uint32).reshape(-1, 2), words])
        self._order = np.argsort(keys.view(f"S{keys[0].nbytes}").ravel())
        words = words[self._order]
        part = part[self._order]
        lcp_lengths = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(
            axis=1
        )
        self._matched = np.where(part[1:] == part[:-1], lcp_lengths, -1)

    def classes(self, n_words: int) -> np.ndarray:
        """Return equivalence class ids that group suffixes by partition and first ``n_words`` context words."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = arrays.lengths_to_offsets(self._matched < n_words)
        return class_ids


def _collect_removal_spans(matches: DataFrame, shape: _WindowShape) -> DataFrame:
    """Collect each document's spans that repeat within or across bucket partitions.

    A fingerprint has at most one row per bucket partition.
    """
    rank = F.rank().over(
        Window.partitionBy("fingerprint").orderBy(*_DOCUMENT_KEY, "start")
    )
    across_parts = (
        matches.filter("fingerprint IS NOT NULL")
        .withColumn("place", rank)
        .filter("place > 1")
    )
    repeats = (
        matches.filter("fingerprint IS NULL")
        .unionByName(across_parts.drop("place"))
        .repartition(*_DOCUMENT_KEY)
    )
    # Spans that start less than a window apart overlap, so merge them into at most one span per window length.
    binned = repeats.groupBy(*_DOCUMENT_KEY, F.floor(F.col("start") / shape.window))
    merged = binned.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy(_DOCUMENT_KEY).agg(F.collect_list("span").alias("cuts"))


def _remove_spans(texts: pa.Array, cuts: pa.ListArray) -> pa.StructArray:
    words = WordOffsets(texts)
    row = np.repeat(np.arange(len(texts)), cuts.value_lengths().fill_null(0))
    # Offset by the row index so that spans from adjacent texts are never merged.
    offsets = words.bounds + np.arange(len(texts) + 1)
    word_starts, word_ends = arrays.merge_spans(
        *(offsets[row] + field.to_numpy() for field in cuts.flatten().flatten())
    )
    bounds = np.searchsorted(word_starts, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    starts = words.starts[word_starts - row]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[word_ends - row],
        words.text_bounds[row + 1],
    )

    remaining_bytes = np.delete(words.data, arrays.concat_ranges(starts, ends - starts))
    cleaned = arrays.to_string_array(
        words.text_bounds - arrays.lengths_to_offsets(ends - starts)[bounds],
        remaining_bytes,
    )
    code_point_offsets = arrays.count_code_points(
        words.data, words.text_bounds[row], np.stack([starts, ends])
    )
    spans = pa.StructArray.from_arrays(
        list(code_point_offsets.astype(np.int32)), ["start", "end"]
    )
    n_words = np.diff(arrays.lengths_to_offsets(word_ends - word_starts)[bounds])
    return pa.StructArray.from_arrays(
        [cleaned, n_words, arrays.to_list_array(bounds, spans)],
        ["text", "n_words", "spans"],
    )
