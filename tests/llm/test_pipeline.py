import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flatworth.llm.queries import read_dataset
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def run_stages(spark, rows, data_dir) -> list[list]:
    """Run each pipeline stage with extra input columns and return the collected output of every stage."""
    docs_df = make_documents_df(spark, rows, "lang", "source").withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        docs_df = stage(
            spark,
            docs_df.withColumns(
                dict.fromkeys(["score", "row_key", "length"], F.lit("extra"))
            ),
            data_dir,
        )
        outputs.append(docs_df.collect())
        docs_df = spark.createDataFrame(outputs[-1], docs_df.schema)
    return outputs


def test_applies_all_stages_and_preserves_clean_and_edge_case_documents(
    spark, data_dir
):
    # The insults and the password are synthetic test data.
    base_text = generate_text(0, 200)
    long_text = generate_text(1, 20_000)
    rows = [
        *[(1, base_text)] * 2,
        (2, apply_random_edits(base_text, 1, 1)),
        (3, "you stupid idiot, worthless moron and pathetic loser"),
        (4, "own words " + " ".join(base_text.split()[20:80])),
        (5, "password=madeup123"),
        (6, None),
        (7, ""),
        (8, long_text),
        (9, " ".join(base_text.split()[:50])),
        (None, "no id"),
    ]
    *cleaned, sequences = run_stages(spark, rows, data_dir)
    assert [len(output) for output in cleaned] == [10, 8, 7, 7]
    expected = {
        1: base_text,
        4: "own words ",
        5: "password=[REDACTED]",
        6: None,
        7: "",
        8: long_text,
        None: "no id",
    }
    assert {row.doc_id: row.text for row in cleaned[-1]} == expected
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in cleaned[-1]
    )
    assert sum(row.used for row in sequences) == sum(
        len(split_words(text)) for text in expected.values()
    )


def test_empty_input_returns_no_sequences(spark, data_dir):
    assert run_stages(spark, [], data_dir) == [[]] * 5


def test_run_drops_toxic_documents_and_keeps_most_others(spark, data_dir):
    packed_ids = {
        doc_id
        for row in corpus_pipeline.run(spark, data_dir).collect()
        for doc_id in row.doc_ids
    }
    labels = read_dataset(spark, data_dir, "labels").collect()
    non_toxic_retained, toxic_retained = (
        [row.doc_id in packed_ids for row in labels if row.toxic == label]
        for label in (0, 1)
    )
    assert sum(toxic_retained) / len(toxic_retained) < 0.35 and sum(
        non_toxic_retained
    ) / len(non_toxic_retained) == pytest.approx(0.9, abs=0.08)
