"""Best-fit packing of documents into training sequences of several permitted lengths.

Only documents longer than the maximum sequence length are split. Chunks are hash-partitioned into shards of bounded
size. The shard count depends only on the data, so the sequences are the same on any cluster. The contents are
shuffled once. Duplicates of a very frequent row would all hash to one shard, so they are salted with a copy number.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flatworth.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
    to_string_array,
)
from flatworth.llm.columns import sanitize_text
from flatworth.llm.piles import DuplicateGroups
from flatworth.llm.tasks import map_batches, map_numbered_groups
from flatworth.llm.words import WordOffsets

CAPACITIES = (512, 1024, 2048, 4096, 8192)


def training_cost(capacity: int) -> float:
    """Estimate a sequence's cost in tokens: a fixed overhead, its length and a quadratic attention term."""
    return 64 + capacity + capacity**2 / 65_536


def pack_sequences(
    docs: DataFrame,
    column: str = "text",
    capacities: Iterable[int] = CAPACITIES,
    cost: Callable[[int], float] = training_cost,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack ``column``, either text (measured in words) or a token array, into one row per sequence.

    Each row has ``sequence_id``, ``capacity``, ``used`` and ``padding``, plus arrays with one entry per chunk:
    ``doc_ids``, ``starts`` (the chunk's offset in its document), ``lengths`` and ``contents``. Concatenating a
    document's chunks in offset order reconstructs it exactly. Ties in length are broken by ascending ``doc_id``.

    Every input row is packed, including duplicates and rows with a null id. A null or empty document becomes a chunk
    of length 0. Other columns are ignored, and empty input produces no sequences.
    """
    costs = {capacity: cost(capacity) for capacity in sorted(capacities)}
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one capacity, and only positive ones.")
    if isinstance(docs.schema[column].dataType, ArrayType):
        content = F.coalesce(column, F.array())
        chunk_fn = _chunk_arrays
    else:
        content = sanitize_text(column)
        chunk_fn = _chunk_texts
    docs = docs.select(F.col("doc_id").cast("long"), content.alias("content"))
    duplicate_groups = DuplicateGroups(docs, "content", pile_bytes=shard_bytes // 16)
    n_shards = math.ceil(duplicate_groups.total_bytes / shard_bytes) or 1
    shard = F.pmod(
        F.xxhash64("doc_id", "copy", "start", "content"), F.lit(n_shards)
    ).cast("int")
    chunks = (
        chunk_fn(duplicate_groups.numbered(), max(costs))
        .withColumn("shard", shard)
        .drop("copy")
    )
    schema = (
        "sequence_id long, capacity int, used int, padding int, doc_ids array<long>, starts array<int>, "
        f"lengths array<int>, contents array<{docs.schema['content'].dataType.simpleString()}>"
    )
    return map_numbered_groups(
        chunks, "shard", n_shards, lambda batch: _pack_shard(batch, costs), schema
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items with ``lengths`` sorted in descending order, returning each bin's capacity and item indices.

    Each item goes into the open bin with the tightest fit. If none has room, a new bin is opened at the capacity
    with the lowest cost per unit when greedily filled with the remaining items. Finally, each bin is resized to the
    cheapest capacity that holds its contents.
    """
    remaining_lengths = list(reversed(lengths))
    bins = []
    bins_by_free_space = []

    def cost_per_unit(capacity: int, first_length: int) -> float:
        free_space = capacity - first_length
        end = len(remaining_lengths)
        while (
            end := bisect_right(remaining_lengths, free_space, 0, end) - 1
        ) >= 0 and remaining_lengths[end]:
            free_space -= remaining_lengths[end]
        return costs[capacity] / max(capacity - free_space, 1)

    for item, length in enumerate(lengths):
        remaining_lengths.pop()
        if (best_fit := bisect_left(bins_by_free_space, (length, 0))) < len(
            bins_by_free_space
        ):
            free_space, bin_index = bins_by_free_space.pop(best_fit)
        else:
            _, free_space = min(
                (cost_per_unit(capacity, length), capacity)
                for capacity in costs
                if capacity >= length
            )
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(item)
        insort(bins_by_free_space, (free_space - length, bin_index))

    def find_cheapest_capacity(items: list[int]) -> int:
        used = sum(lengths[item] for item in items)
        return min((capacity for capacity in costs if capacity >= used), key=costs.get)

    return [(find_cheapest_capacity(items), items) for items in bins]


def _chunk_arrays(docs: DataFrame, longest: int) -> DataFrame:
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("content") - 1, F.lit(0)), F.lit(longest)
    )
    chunk_structs = F.transform(
        starts, lambda start: F.struct(start, F.slice("content", start + 1, longest))
    )
    chunks = docs.select(
        "doc_id", "copy", F.inline(chunk_structs).alias("start", "content")
    )
    return chunks.withColumn("length", F.size("content"))


def _chunk_texts(docs: DataFrame, longest: int) -> DataFrame:
    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordOffsets(batch["content"])
        n_chunks = np.maximum(-(-words.counts // longest), 1)
        row_indices = np.repeat(np.arange(len(batch)), n_chunks)
        starts = concat_ranges(0, n_chunks) * longest
        byte_offsets = words.text_bounds[row_indices]
        byte_offsets[starts > 0] = words.starts[
            (words.bounds[row_indices] + starts)[starts > 0]
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "copy": batch["copy"].take(row_indices),
                "start": starts.astype(np.int32),
                "content": to_string_array(
                    np.append(byte_offsets, len(words.data)), words.data
                ),
                "length": np.minimum(
                    words.counts[row_indices] - starts, longest
                ).astype(np.int32),
            }
        )

    return map_batches(
        docs,
        chunk_batch,
        "doc_id long, copy long, start int, content string, length int",
    )


def _pack_shard(chunks: pa.RecordBatch, costs: Mapping[int, float]) -> pa.RecordBatch:
    chunks = chunks.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    capacities, bins = zip(*pack_best_fit(chunks["length"].to_pylist(), costs))
    chunks, offsets = chunks.take(np.concatenate(bins)), lengths_to_offsets(
        [len(items) for items in bins]
    )
    capacities = np.array(capacities, np.int32)
    used = np.add.reduceat(chunks["length"].to_numpy(), offsets[:-1], dtype=np.int32)
    return pa.record_batch(
        {
            "sequence_id": (chunks["shard"][0].as_py() << 32) + np.arange(len(bins)),
            "capacity": capacities,
            "used": used,
            "padding": capacities - used,
            **{
                f"{name}s": to_list_array(offsets, chunks[name])
                for name in ("doc_id", "start", "length", "content")
            },
        }
    )
