"""Tests for large groups of exact duplicate rows, including identical IDs."""

from collections import Counter

from flatworth.llm.jaccard import drop_near_duplicates
from flatworth.llm.passages import remove_repeated_passages
from flatworth.llm.piles import DuplicateGroups
from tests.llm.corpus import make_documents_df, generate_text


def test_only_large_duplicate_groups_are_merged_or_numbered(spark):
    unskewed_rows = [(1, "b"), (2, "a"), (2, "a"), (3, "x" * 999)]
    groups = DuplicateGroups(
        make_documents_df(
            spark, [(1, "a")] * 9 + [(None, None)] * 5_000 + unskewed_rows, "row_hash"
        ),
        pile_bytes=500,
    )
    assert groups.total_bytes == 64 * 5_013 + 12 + 999
    expected_merged = [
        (*row, "extra") for row in [(1, "a"), (None, None), *unskewed_rows]
    ]
    assert Counter(map(tuple, groups.merged().collect())) == Counter(expected_merged)
    expected_numbered = [(1, "a", i) for i in range(9)] + [
        (None, None, i) for i in range(5_000)
    ]
    assert Counter(map(tuple, groups.numbered().collect())) == Counter(
        expected_numbered + [(*row, None) for row in unskewed_rows]
    )


def test_deduplication_treats_duplicate_group_as_one_document(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    docs_df = make_documents_df(
        spark, [(1, text)] * 600 + [(2, text)] * 600 + [(3, other_text)], "row_hash"
    )
    assert sorted(drop_near_duplicates(docs_df).collect()) == [
        (1, text, "extra"),
        (3, other_text, "extra"),
    ]
    deduped_df = remove_repeated_passages(docs_df).select("doc_id", "text")
    assert Counter(map(tuple, deduped_df.collect())) == {
        (1, text): 600,
        (2, ""): 600,
        (3, other_text): 1,
    }
