from flatworth.llm import queries
from flatworth.llm.quality import (
    BASE_POLICY,
    Policy,
    ablate_rules,
    apply_policy,
    build_ledger,
    build_rule_mask,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, query_sql

BASE_MEASUREMENTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def generate_alphabetic_words(seed: int, n_words: int) -> list[str]:
    return (
        generate_text(seed, n_words)
        .translate(str.maketrans("0123456789", "abcdefghij"))
        .split()
    )


def test_measurements_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n\n \n ": (0, 0, 0, 0, 0),
        "🙂é\u00a0x #|": (2, 6, 2, 0, 0),
        "a b\na b\n\na b \na b": (8, 8, 0, 2, 8),
        "a b c x a b c y": (8, 8, 0, 0, 6),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a A": (5, 5, 0, 0, 4),
        "la " * 100_000: (100_000, 200_000, 0, 0, 100_000),
    }
    ledger_df = build_ledger(
        make_documents_df(spark, enumerate(cases), "words", "keys", "n_words")
    ).orderBy("doc_id")
    assert [
        tuple(row) for row in ledger_df.select(BASE_MEASUREMENTS).collect()
    ] == list(cases.values())


def test_each_rule_sets_its_own_bit(spark):
    words = generate_alphabetic_words(0, 60)
    cases = {
        (): " ".join(words[:50]),
        ("too_short",): " ".join(words[:49]),
        ("repetitive",): " ".join(words + words[:21]),
        ("symbol_heavy",): " ".join(words) + " #######",
        ("repeated_lines",): "\nmenu\n".join(words),
        ("odd_word_length",): " ".join(word * 3 for word in words),
        ("few_letters",): " ".join(word + "123456" for word in words),
        ("shouting",): " ".join(words).upper(),
        ("trailing_off",): " ".join(words) + "... ",
        ("mostly_bullets",): "- " + " ".join(words),
    }
    ledger_df = build_ledger(
        make_documents_df(spark, enumerate(cases.values()))
    ).orderBy("doc_id")
    assert [row.failures for row in ledger_df.collect()] == [
        build_rule_mask(rules) for rules in cases
    ]


def test_policies_and_ablations_require_only_failure_bitmasks(spark):
    failures = [
        [],
        ["too_short"],
        ["shouting"],
        ["shouting", "few_letters"],
        ["shouting", "few_letters", "too_short"],
    ]
    ledger_df = spark.createDataFrame(
        [(build_rule_mask(rules),) for rules in failures], "failures long"
    )
    policy = Policy(9, ("too_short",), ("shouting", "few_letters"))
    assert [row.kept for row in apply_policy(ledger_df, BASE_POLICY).collect()] == [
        True,
        False,
        True,
        True,
        False,
    ]
    reevaluated_df = apply_policy(apply_policy(ledger_df), policy)
    assert [row.kept for row in reevaluated_df.collect()] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert {row[0]: row[1:] for row in ablate_rules(ledger_df, policy).collect()} == {
        "too_short": (2, 1, 0, build_rule_mask(["shouting", "few_letters"])),
        "shouting": (3, 1, 0, build_rule_mask(["too_short", "few_letters"])),
        "few_letters": (
            2,
            1,
            build_rule_mask(["shouting"]),
            build_rule_mask(["too_short", "shouting"]),
        ),
    }


def test_handles_null_ids_duplicates_and_empty_input(spark):
    ledger_df = build_ledger(
        make_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")])
    )
    assert [row.doc_id for row in ledger_df.collect()] == [None, 1, 1]
    assert ablate_rules(build_ledger(make_documents_df(spark, []))).collect() == []


def test_filter_tokenizes_once_without_python_udfs_or_shuffle(spark, data_dir, capsys):
    apply_policy(
        build_ledger(queries.read_dataset(spark, data_dir, "documents"))
    ).filter("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1 and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    expected = query_sql(queries.QUALITY_VERDICTS_SQL, data_dir, "documents")
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
