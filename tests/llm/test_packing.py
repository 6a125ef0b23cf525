from collections import Counter, defaultdict

import pytest

from flatworth.llm import queries
from flatworth.llm.packing import CAPACITIES, pack_best_fit, pack_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)


def validate_and_unpack(sequences, capacities, length_fn) -> dict:
    """Assert that each sequence has consistent lengths and minimal capacity, and return ordered chunks per document."""
    chunks_by_doc = defaultdict(list)
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        assert row.lengths == [length_fn(content) for content in row.contents]
        assert sum(row.lengths) == row.used == row.capacity - row.padding
        assert row.capacity == min(
            capacity for capacity in capacities if capacity >= row.used
        )
        for doc_id, start, content in zip(row.doc_ids, row.starts, row.contents):
            chunks_by_doc[doc_id].append((start, content))
    return {
        doc_id: [content for _, content in sorted(chunks)]
        for doc_id, chunks in chunks_by_doc.items()
    }


def n_words(text: str) -> int:
    return len(split_words(text))


def test_best_fit_assigns_item_to_tightest_bin():
    assert pack_best_fit([7, 5, 4, 1], {10: 10}) == [(10, [0]), (10, [1, 2, 3])]


def test_best_fit_opens_bin_with_lowest_unit_cost():
    assert pack_best_fit([4, 4], {4: 5, 8: 9}) == [(8, [0, 1])]
    assert pack_best_fit([4, 4], {4: 5, 8: 11}) == [(4, [0]), (4, [1])]


def test_best_fit_downsizes_underfilled_bin():
    assert pack_best_fit([7, 6, 3], {6: 7, 10: 10}) == [(10, [0, 2]), (6, [1])]


def test_packing_is_lossless_and_independent_of_partitioning(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                f" {generate_text(0, 20_000)}\n",
                *(generate_text(n, n % 130) for n in range(400)),
            ]
        )
    )
    docs_df = make_documents_df(spark, rows, "content", "length", "shard")
    settings = {"capacities": (16, 64), "shard_bytes": 90_000}
    sequences = sorted(pack_sequences(docs_df, **settings).collect())
    chunks_by_doc = validate_and_unpack(sequences, (16, 64), n_words)
    assert {doc_id: "".join(chunks) for doc_id, chunks in chunks_by_doc.items()} == {
        doc_id: text or "" for doc_id, text in rows
    }
    assert all(
        len(chunks_by_doc[doc_id]) == max(-(-n_words(text) // 64), 1)
        for doc_id, text in rows
    )
    assert (
        sorted(pack_sequences(docs_df.repartition(7), **settings).collect())
        == sequences
    )


def test_packs_token_arrays_with_duplicate_rows_and_null_ids(spark):
    rows = [(1, list(range(9))), (2, [7]), (2, [7]), (None, [5, 5]), (3, None), (4, [])]
    sequences = pack_sequences(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), "ids", (2, 4)
    ).collect()
    expected = {
        1: [[0, 1, 2, 3], [4, 5, 6, 7], [8]],
        2: [[7], [7]],
        None: [[5, 5]],
        3: [[]],
        4: [[]],
    }
    assert validate_and_unpack(sequences, (2, 4), len) == expected


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(make_documents_df(spark, [])).collect() == []


def test_query_packs_all_words_with_low_padding_ratio(spark, data_dir):
    sequences = queries.packed_sequences(spark, data_dir).collect()
    texts = {
        doc_id: "".join(chunks)
        for doc_id, chunks in validate_and_unpack(
            sequences, CAPACITIES, n_words
        ).items()
    }
    assert texts == dict(
        queries.read_dataset(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sum(row.padding for row in sequences) < 0.005 * sum(
        row.capacity for row in sequences
    )


@pytest.mark.parametrize(
    ("doc_id", "text"), [(7, "a b c d e"), (None, None), (7, [1, 2, 3, 4, 5])]
)
def test_distributes_duplicate_rows_across_shards_independently_of_partitioning(
    spark, doc_id, text
):
    data_type, other_text = (
        ("array<int>", [9]) if isinstance(text, list) else ("string", "z")
    )
    docs_df = spark.createDataFrame(
        [(doc_id, text)] * 10_000 + [(8, other_text)] * 2,
        f"doc_id long, text {data_type}",
    )
    single_partition, multi_partition = (
        sorted(
            pack_sequences(
                docs_df.repartition(n), capacities=[16], shard_bytes=40_000
            ).collect()
        )
        for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert Counter(
        packed_id for row in single_partition for packed_id in row.doc_ids
    ) == {doc_id: 10_000, 8: 2}
    assert (
        max(
            Counter(
                row.sequence_id >> 32 for row in single_partition for _ in row.doc_ids
            ).values()
        )
        < 800
    )
