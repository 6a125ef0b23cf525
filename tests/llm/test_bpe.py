import hashlib
import json
import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from flatworth.llm import queries
from flatworth.llm.bpe import Encoder, Vocabulary, decode_tokens, encode_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003\u3000aAeéΣİß1½'!-",
    "\u0301",
    "'s",
    "'LL",
    "the",
    "</w>",
    "<|endoftext|>",
    "🙂",
]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_token_ids_match_reference_tokenizer_on_arbitrary_text(tokenizer_file):
    encoder = Encoder(Vocabulary(tokenizer_file))
    reference = Tokenizer.from_file(tokenizer_file)

    def assert_same_ids(texts: list[str]) -> None:
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    rng = random.Random(0)
    assert_same_ids(["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(5_000)])
    for alphabet in ("a", "ah", "!.-", "einrst"):
        assert_same_ids(["".join(rng.choices(alphabet, k=n)) for n in range(200)])
    assert_same_ids(
        [f"a{chr(code_point)}b {chr(code_point)}1" for code_point in range(0x600)]
    )
    settings(deadline=None, database=None)(
        given(strategies.lists(strategies.text()))(assert_same_ids)
    )()


def test_round_trip_matches_reference_tokenizer_on_edge_cases_and_long_texts(
    spark, tokenizer_file
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a <|endoftext|>b"),
        (7, "x" * 50_001),
        (8, generate_text(0, 60_000)),
        (3, "one"),
    ]
    encoded_df = encode_texts(
        make_documents_df(spark, rows, "token_ids", "decoded"), tokenizer_file
    )
    result = decode_tokens(encoded_df, tokenizer_file).collect()
    reference = Tokenizer.from_file(tokenizer_file)
    assert len(result) == len(rows)
    for row in result:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)


def test_decode_skips_null_and_out_of_range_token_ids(spark, tokenizer_file):
    tokens_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 127],)], "token_ids array<int>"
    )
    expected = Tokenizer.from_file(tokenizer_file).decode([64, 127])
    assert [
        row.decoded for row in decode_tokens(tokens_df, tokenizer_file).collect()
    ] == ["", expected]


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        decode_tokens(
            encode_texts(make_documents_df(spark, []), tokenizer_file), tokenizer_file
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(tokenizer_file, tmp_path):
    with open(tokenizer_file, encoding="utf-8") as file:
        (tmp_path / "other.json").write_text(
            json.dumps(json.load(file) | {"normalizer": {"type": "NFKD"}})
        )
    with pytest.raises(ValueError, match="not plain byte-level BPE"):
        Vocabulary(str(tmp_path / "other.json"))


def test_query_digests_match_reference_tokenizer(spark, data_dir):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = set()
    for row in queries.read_dataset(spark, data_dir, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        set(map(tuple, queries.token_round_trip(spark, data_dir).collect())) == expected
    )
