"""All credentials in these tests are fake."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from flatworth.llm import queries
from flatworth.llm.automata import Automaton
from flatworth.llm.secrets import (
    BASE_RULES,
    RULES,
    Scanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def find_spans_with_regex(text: str, group: int = 1) -> list[tuple]:
    matches = (
        (kind, min_len, m)
        for kind, (pattern, min_len) in BASE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    spans = (
        (kind, *m.span(group)) for kind, min_len, m in matches if len(m[1]) >= min_len
    )
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "pattern",
    ["(a|b)*abb", "a{2,4}b?", "(ab?){2}|c+", "(?i)(?:A|)[^a]{2,}", r"a{0}\x62.c{0,2}"],
)
def test_automata_match_python_regex(pattern):
    forward_dfa = Automaton.compile([pattern])
    reverse_dfa = Automaton.compile([pattern], anywhere=True, backwards=True)
    data = bytes(random.Random(0).choices(b"aabbc", k=3_000))
    regex = re.compile(pattern.encode())
    match_starts = reverse_dfa.accepts[
        reverse_dfa.states(np.frombuffer(data, np.uint8)[::-1])
    ][::-1]
    for offset in range(len(data)):
        assert bool(match_starts[offset]) == bool(regex.match(data, offset))
        chunk = data[offset : offset + 9]
        assert forward_dfa.match_ends(chunk, 0) == [
            end for end in range(len(chunk) + 1) if regex.fullmatch(chunk[:end])
        ]


def test_automata_are_minimal():
    assert (
        len(Automaton.compile(["(a|b)*abb"]).accepts)
        == len(Automaton.compile(["(b*a*)*a(bb|bb)"]).accepts)
        == 5
    )


@pytest.mark.parametrize("pattern", ["^a", "a+?", r"(a)\1", "a(?=b)", r"a\b"])
def test_compile_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([pattern])


def test_spans_match_regex_on_text_with_many_secrets():
    fragments = [
        "token",
        "PassWD",
        "api_Key",
        "ſecret",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "c",
        *"==:\"'  \né🙂",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(4_000)]
    texts += ["token=" + "a1" * 40_000, "a" * 12, "a" * 12]
    findings = Scanner(BASE_RULES).find(pa.array(texts)).to_pylist()
    assert [[tuple(span.values()) for span in spans] for spans in findings] == [
        find_spans_with_regex(text) for text in texts
    ]


def test_detects_additional_secret_formats():
    filler = "X" * 36
    texts = {
        "github_token": f"ghp_{filler}",
        "slack_token": f"xoxb-{filler}",
        "google_api_key": f"AIza{filler}",
        "stripe_key": f"sk_live_{filler}",
        "json_web_token": f"eyJX.eyJX.{filler}",
        "bearer_token": f"Authorization: Bearer {filler}",
        "url_password": "db://user:made-up@example.org",
        "private_key": f"-----BEGIN TEST PRIVATE KEY-----\n{filler}\n-----END TEST PRIVATE KEY-----",
    }
    findings = Scanner(RULES).find(pa.array(list(texts.values()))).to_pylist()
    assert [[span["kind"] for span in spans] for spans in findings] == [
        [kind] for kind in texts
    ]
    assert Scanner(RULES).redact(
        pa.array([texts["url_password"]]), "*"
    ).to_pylist() == ["db://user:*@example.org"]


def test_handles_edge_cases_duplicates_and_long_text(spark):
    long_text = generate_text(0, 100_000)
    secret_text = f'é token = "{"0f" * 12}" and AKIA{"X" * 16}.'
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, secret_text),
        (None, secret_text),
        (9, f"{long_text} {secret_text}"),
    ]
    docs_df = make_documents_df(spark, rows, "secrets")
    redacted = 'é token = "[REDACTED]" and [REDACTED].'
    assert [row.secrets for row in find_secrets(docs_df).collect()] == [
        find_spans_with_regex(text or "") for _, text in rows
    ]
    assert [row.text for row in redact_secrets(docs_df).collect()] == [
        *EDGE_CASE_TEXTS,
        redacted,
        redacted,
        f"{long_text} {redacted}",
    ]
    assert redact_secrets(find_secrets(make_documents_df(spark, []))).collect() == []


def test_query_matches_reference_regex(spark, data_dir):
    expected = set()
    for row in queries.read_dataset(spark, data_dir, "documents").collect():
        spans = find_spans_with_regex(row.text, group=0)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.add(
            (row.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert {
        row[:5] for row in queries.secret_findings(spark, data_dir).collect()
    } == expected


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    fragments = [
        "token",
        "PassWD",
        "api_Key",
        "ſecret",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        *"c==:\"'  \n\0é🙂",
    ]
    rng = random.Random(1)
    texts = [f'é Token = "{"0f" * 12}" passwd=short', None, ""]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(2_000)
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert findings[0].spans == "assign:2:35,hex:11:35"
    for row, text in zip(findings, texts, strict=True):
        spans = find_spans_with_regex(text or "", group=0)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
