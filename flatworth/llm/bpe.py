"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text alone yields the same two tokens (van Antwerpen and Neubeck, 2024). The encoder therefore
never applies merges. It takes the longest token found by an Aho-Corasick automaton, falls back to shorter ones
while the pair is incompatible, and backtracks from dead ends, visiting each once. Runtime is linear in word length.

Token ids match the ``tokenizers`` library for its byte-level BPE files, with or without an end-of-word suffix.
"""

import codecs
import json
import math
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flatworth.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    from_string_array,
    to_list_array,
    to_string_array,
)
from flatworth.llm.columns import sanitize_text
from flatworth.llm.tasks import batch_udf
from flatworth.llm.words import WordOffsets

# The two published pre-tokenization patterns: one keeps whitespace and the other drops it.
_SPLIT_PATTERN_KEEP_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPLIT_PATTERN_DROP_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Vocabulary files store printable bytes as themselves and map the rest to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}
_ALPHABET = bytes(range(256)).decode("latin-1").translate(_BYTE_TO_UNICODE)
_END_OF_WORD = "\u0200"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_REMEMBERED, _WORDS_AT_ONCE = 200_000, 16_384


def encode_texts(
    docs: DataFrame, tokenizer_file: str, packed: bool = False
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without adding special tokens, truncating or padding.

    The ids are an array or, if ``packed``, binary little-endian 32-bit integers, the format trainers read.

    Special token strings in the text are encoded as those tokens. Null or empty text yields no tokens. All rows
    are preserved, including duplicates, and an existing ``token_ids`` column is replaced. ``tokenizer_file`` only
    needs to exist on the driver.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def create_encode_fn() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(vocabulary)
        return encoder.encode_packed if packed else encoder.encode

    encode_udf = batch_udf(
        docs.sparkSession, create_encode_fn, "binary" if packed else "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode_tokens(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``token_ids`` (packed or not), including special tokens.

    Null and unknown ids are skipped, and a null list is treated as empty. If the tokenizer file defines no decoder,
    the output is the raw vocabulary strings joined by spaces.
    """
    vocabulary = Vocabulary(tokenizer_file)
    decode_udf = batch_udf(
        rows.sparkSession, lambda: Decoder(vocabulary).decode, "binary"
    )
    return rows.withColumn(
        "decoded", F.make_valid_utf8(decode_udf(F.col("token_ids")).cast("string"))
    )


class Vocabulary:
    """A parsed ``tokenizers`` JSON file. Rejects settings for which this encoder would produce different ids."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model = config["model"]
        token_to_id = config["model"]["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.spellings = {
            token_id: token
            for token, token_id in (token_to_id | self.special_ids).items()
        }
        self.parts = {
            token_to_id[left + right]: (token_to_id[left], token_to_id[right])
            for left, right in model["merges"]
        }
        self.word_end = model["end_of_word_suffix"]
        self.decodes_bytes = config["decoder"] is not None
        self.lowers_case = config["normalizer"] is not None
        self.text_rules = json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        *splits, byte_level = config["pre_tokenizer"].get(
            "pretokenizers", [config["pre_tokenizer"]]
        )
        self.split = (
            _SPLIT_PATTERN_DROP_SPACES if splits else _SPLIT_PATTERN_KEEP_SPACES
        )

        expected_split = {
            "type": "Split",
            "pattern": {"Regex": self.split},
            "behavior": "Removed",
            "invert": True,
        }
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        checks = (
            config["normalizer"]
            in (None, {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS}),
            byte_level["type"] == "ByteLevel" and not byte_level["add_prefix_space"],
            splits == ([] if byte_level.get("use_regex") else [expected_split]),
            not self.decodes_bytes or config["decoder"]["type"] == "ByteLevel",
            not any(
                model.get(name)
                for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            ),
            not any(
                token[flag]
                for token in config["added_tokens"]
                for flag in unsupported_flags
            ),
            not regex.search(r"\s", "".join(self.special_ids)),
            [token_to_id[left + right] for left, right in model["merges"]]
            == sorted(self.parts),
        )
        if not all(checks):
            raise ValueError(
                f"{tokenizer_file} is not plain byte-level BPE with ids in the order of its merges."
            )


class BacktrackingEncoder:
    """Encodes a single pre-token given in the vocabulary's byte-level alphabet."""

    def __init__(self, vocabulary: Vocabulary):
        self._parts = vocabulary.parts
        self._merged = {pair: token for token, pair in self._parts.items()}
        self._ending = _END_OF_WORD if vocabulary.word_end else ""
        self._compatible = lru_cache(_REMEMBERED)(self._stay_apart)
        texts = {
            token: token_str[0] + _END_OF_WORD * (len(token_str) > 1)
            for token, token_str in vocabulary.spellings.items()
            if token_str[1:] in ("", vocabulary.word_end) and token not in self._parts
        }
        for token, (left, right) in self._parts.items():
            # A token is unreachable if an earlier merge crosses the boundary between its two parts.
            if (
                left in texts
                and right in texts
                and self._stay_apart(left, right, token)
            ):
                texts[token] = texts[left] + texts[right]
        token_ids = {text: token for token, text in texts.items()}
        # Scanning a reversed pre-token yields the tokens that start at each position.
        self._automaton = ahocorasick.Automaton()
        # Transitions are tried in insertion order, so add the earliest (most frequent) merges first.
        for text in sorted(
            token_ids, key=lambda text: token_ids[text] not in self._parts
        ):
            lengths = range(len(text), 0, -1)
            self._automaton.add_word(
                text[::-1],
                [(token_ids[text[:n]], n) for n in lengths if text[:n] in token_ids],
            )
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge before ``rank_limit`` crosses the token boundary, by undoing merges in reverse order."""
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                # Merges of equal rank apply left to right, so one across the boundary would take precedence.
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode(self, pretoken: str) -> bytes:
        """Return the token ids as packed 32-bit integers."""
        reversed_text = self._ending + pretoken[::-1]
        # Candidate tokens per position, longest first, or None for a dead end. Index -1 is the end-of-input sentinel.
        candidates = [None] * len(reversed_text) + [True]
        for pos, matches in self._automaton.iter(reversed_text):
            candidates[pos] = candidates[pos] or matches
        is_compatible = self._compatible
        tokens = array("i")
        positions = array("i")
        pos = len(reversed_text) - 1
        while pos >= 0:
            for token, length in candidates[pos]:
                if candidates[pos - length] and (
                    not tokens or is_compatible(tokens[-1], token)
                ):
                    tokens.append(token)
                    positions.append(pos)
                    pos -= length
                    break
            else:
                candidates[pos] = None
                tokens.pop()
                pos = positions.pop()
        return tokens.tobytes()


class Encoder:
    """Encodes batches of texts. Pre-tokens never cross the end of a word, so each distinct word is encoded once."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._backtracker = BacktrackingEncoder(vocabulary)
        self._text_rules = Tokenizer.from_str(vocabulary.text_rules)
        special_patterns = [
            regex.escape(token)
            for token in sorted(vocabulary.special_ids, key=len, reverse=True)
        ]
        self._split_at_specials = regex.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._not_plain = "|".join([r"[^\t-\r -~\x{A1}-\x{24F}]", *special_patterns])
        # Adapt the pre-tokenization pattern to NUL-terminated words, with each NUL as its own pre-token.
        split_pattern = vocabulary.split.replace(r"\S", r"[^\s]").replace(
            "[^", r"[^\x00"
        )
        self._split_plain = regex.compile(rf"\x00|{split_pattern}").findall
        self._piece_ids = lru_cache(_REMEMBERED)(self._encode_piece)
        self._word_ids = lru_cache(_REMEMBERED // 4)(self._encode_any_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _unpack_token_ids(self.encode_packed(texts))

    def encode_packed(self, texts: pa.Array) -> pa.BinaryArray:
        words = WordOffsets(texts)
        last_byte = words.data[words.ends - 1]
        second_last_byte = words.data[words.ends - 2]
        is_boundary = np.zeros(len(words.data) + 1, bool)
        is_boundary[
            words.ends[
                (last_byte < 0x80) | ~np.isin(second_last_byte, _MULTIBYTE_SPACE_BYTES)
            ]
        ] = True
        is_boundary[words.text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        words_with_spaces = to_string_array(boundaries, words.data).dictionary_encode()
        distinct = words_with_spaces.dictionary
        batch_size = _WORDS_AT_ONCE
        encoded = [
            self._encode_words(distinct[i : i + batch_size])
            for i in range(0, len(distinct) or 1, batch_size)
        ]
        offsets, ids = from_string_array(
            pa.concat_arrays(encoded).take(words_with_spaces.indices)
        )
        return to_string_array(
            offsets[np.searchsorted(boundaries, words.text_bounds)], ids
        ).view(pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words, using a fast path that lowercases and splits Latin words without special tokens in bulk."""
        needs_fallback = pc.match_substring_regex(words, self._not_plain)
        latin_text = "\0".join(
            [*pc.if_else(needs_fallback, "", words).to_numpy(zero_copy_only=False), ""]
        )
        pretokens = self._split_plain(
            latin_text.lower() if self._vocabulary.lowers_case else latin_text
        )
        ids = np.frombuffer(b"".join(map(self._piece_ids, pretokens)), np.int32)
        ends = np.flatnonzero(ids < 0)
        encoded = to_string_array(
            4 * np.append(0, ends - np.arange(len(ends))), ids[ids >= 0]
        ).view(pa.binary())
        fallback_ids = pa.array(
            map(self._word_ids, words.filter(needs_fallback).to_pylist()), pa.binary()
        )
        return pc.replace_with_mask(encoded, needs_fallback, fallback_ids)

    def _encode_piece(self, pretoken: str) -> bytes:
        if pretoken == "\0":
            return array("i", [-1]).tobytes()
        return self._backtracker.encode(
            codecs.charmap_decode(pretoken.encode(), "strict", _ALPHABET)[0]
        )

    def _encode_any_word(self, word: str) -> bytes:
        """Encode a word using the tokenizer file's own normalizer and pre-tokenizer.

        Outside the Latin range, case mapping, composition and letter classes depend on the Unicode version.
        """
        ids = []
        for part in self._split_at_specials(word):
            if part in self._vocabulary.special_ids:
                ids.append(array("i", [self._vocabulary.special_ids[part]]))
                continue
            if self._vocabulary.lowers_case:
                part = self._text_rules.normalizer.normalize_str(part)
            pretokens = self._text_rules.pre_tokenizer.pre_tokenize_str(part)
            ids += (self._backtracker.encode(pretoken) for pretoken, _ in pretokens)
        return b"".join(ids)


def _unpack_token_ids(packed: pa.BinaryArray) -> pa.ListArray:
    offsets, data = from_string_array(packed)
    return to_list_array(offsets // 4, data.view("<i4"))


class Decoder:
    """Decodes token ids using a single buffer of token bytes and an offset table indexed by id."""

    def __init__(self, vocabulary: Vocabulary):
        token_strs = [
            vocabulary.spellings.get(token_id, "")
            for token_id in range(max(vocabulary.spellings) + 1)
        ]
        unicode_to_byte = {
            code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()
        }
        tokens = [
            (
                token_str.translate(unicode_to_byte).encode("latin-1")
                if vocabulary.decodes_bytes and token_str not in vocabulary.special_ids
                else token_str.encode()
            )
            for token_str in token_strs
        ]
        offsets = pa.py_buffer(lengths_to_offsets([len(token) for token in tokens]))
        buffers = [None, offsets, pa.py_buffer(b"".join(tokens))]
        self._table = pa.Array.from_buffers(pa.large_binary(), len(tokens), buffers)
        self._separator = pa.scalar(
            b"" if vocabulary.decodes_bytes else b" ", pa.large_binary()
        )

    def decode(self, id_lists: pa.ListArray | pa.BinaryArray) -> pa.BinaryArray:
        offsets, ids = from_list_array(
            id_lists
            if pa.types.is_nested(id_lists.type)
            else _unpack_token_ids(id_lists)
        )
        is_valid = (ids >= 0) & (ids < len(self._table))
        tokens = to_list_array(
            lengths_to_offsets(is_valid)[offsets],
            self._table.take(ids[is_valid].astype(np.int32)),
        )
        return pc.binary_join(tokens, self._separator).cast(pa.binary())
