import re
from collections import Counter

import pytest

from flatworth.llm import queries
from flatworth.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def deduplicate_passages_brute_force(rows, min_words: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(map(tuple, rows)):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - min_words + 1):
            window = " ".join(words[start : start + min_words])
            if window in seen:
                removed_indices.update(range(start, start + min_words))
            seen.add(window)
        leading_whitespace, *segments = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
        )
        deduped_text = leading_whitespace + "".join(
            word for i, word in enumerate(segments) if i not in removed_indices
        )
        results[doc_id] = (text and deduped_text, len(removed_indices))
    return results


def assert_matches_brute_force(result, rows, min_words: int) -> None:
    result, original_texts = result.collect(), dict(rows)
    assert {
        row.doc_id: (row.text, row.n_removed_words) for row in result
    } == deduplicate_passages_brute_force(rows, min_words)
    for row in result:
        text = original_texts[row.doc_id]
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text


@pytest.mark.parametrize(
    ("min_words", "bucket_rows"), [(50, 1_000), (50, 4), (7, 1_000), (7, 5), (2, 3)]
)
def test_passage_deduplication_matches_brute_force(
    spark, uncoalesced, small_batches, min_words, bucket_rows
):
    passage = generate_text(0, 160)
    texts = [
        f"{generate_text(i, i % 9)}\n{apply_random_edits(passage, i, i % 4)}  {generate_text(-i - 1000, i % 7)}"
        for i in range(1, 50)
    ]
    texts += (
        [generate_text(seed, 150, vocabulary=3) for seed in range(10)]
        + ["la " * 130, "tic tac " * 70]
        + EDGE_CASE_TEXTS * 2
    )
    rows = [((i * 37) % 101 - 30, text) for i, text in enumerate(texts)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), min_words, bucket_rows
    )
    assert_matches_brute_force(result_df, rows, min_words)


def test_removes_50_word_duplicate_at_end_of_long_text_and_keeps_49_word_duplicate(
    spark,
):
    words = generate_text(0, 50).split()
    long_text = generate_text(1, 150_000)
    rows = [
        (1, " ".join(words)),
        (2, f"{long_text} " + "\n".join(words)),
        (3, " ".join(["x", *words[1:]])),
    ]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_removed_words) for row in result] == [
        (rows[0][1], 0),
        (f"{long_text} ", 50),
        (rows[2][1], 0),
    ]


def test_collapses_long_run_of_repeated_word_to_one_occurrence(spark):
    row = remove_repeated_passages(
        make_documents_df(spark, [(1, "la " * 400_000)])
    ).first()
    assert (row.text, row.n_removed_words, row.removed_spans) == (
        "la ",
        399_999,
        [(3, 1_200_000)],
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_text(0, 60)
    rows = [(1, text), (1, text), (2, text), (2, text), (2, "short"), (None, text)]
    result_df = remove_repeated_passages(
        make_documents_df(
            spark, rows, "version", "document", "outcome", "n_removed_words"
        )
    )
    row_counts = Counter(
        map(tuple, result_df.select("doc_id", "text", "n_removed_words").collect())
    )
    assert row_counts == {
        (1, text, 0): 2,
        (2, "", 60): 2,
        (2, "short", 0): 1,
        (None, text, 0): 1,
    }
    assert set(
        map(tuple, result_df.select("version", "document", "outcome").collect())
    ) == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = (
        queries.read_dataset(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_matches_brute_force(queries.deduplicated_passages(spark, data_dir), rows, 50)
