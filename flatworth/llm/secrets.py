"""Detect and redact credentials using a single automaton for all rules.

The combined automaton scans each text once, in reverse, to find every byte offset where a match starts. The scan's
cost is independent of the number of rules. Forward matching then runs only from those few offsets to find the ends.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.llm import arrays
from flatworth.llm.automata import SEPARATOR, Automaton
from flatworth.llm.columns import sanitize_text
from flatworth.llm.tasks import batch_udf


class SecretRule(NamedTuple):
    """Matches the ``context`` and ``secret`` patterns followed by the literal ``ending``.

    Secrets shorter than ``min_length`` bytes are ignored.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""
    ignore_case: bool = False
    ending: str = ""


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("github_token", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("google_api_key", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", 32),
    SecretRule(
        "json_web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30
    ),
    SecretRule("bearer_token", r"[A-Za-z0-9+/_.=-]+", 20, r"Bearer\x20"),
    SecretRule("url_password", r"[^\s:/@]+", 3, r"://[^\s:/@]+:", ending="@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, whole_matches: bool = False
) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in ``text``.

    Offsets are in code points, end exclusive. Each rule's matches are leftmost-longest and non-overlapping, but
    matches from different rules may overlap. Results are sorted by start, then by rule order. Null or empty text
    has no matches. Each input row produces one output row.

    With ``whole_matches``, spans include the rule's context and ending, such as the ``token = `` before a value.
    """
    scanner = Scanner(rules, whole_matches)
    find_udf = batch_udf(
        docs.sparkSession,
        lambda: scanner.find,
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("secrets", find_udf(sanitize_text()))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping or adjacent secrets.

    All rows and other columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    scanner = Scanner(rules)
    redact_udf = batch_udf(
        docs.sparkSession,
        lambda: lambda texts: scanner.redact(texts, placeholder),
        "string",
    )
    return docs.withColumn("text", F.coalesce(redact_udf(sanitize_text()), "text"))


class Scanner:
    """Scans texts for secrets. Rules are compiled once on the driver and serialized with the tasks."""

    def __init__(self, rules: Sequence[SecretRule], whole_matches: bool = False):
        def apply_flags(rule: SecretRule, pattern: str) -> str:
            return "(?i)" * rule.ignore_case + pattern

        def build_secret_pattern(rule: SecretRule) -> str:
            return f"({rule.secret}){re.escape(rule.ending)}"

        self._rules = rules
        self._whole_matches = whole_matches
        full_patterns = [
            apply_flags(rule, f"({rule.context}){build_secret_pattern(rule)}")
            for rule in rules
        ]
        self._starts = Automaton.compile(full_patterns, anywhere=True, backwards=True)
        self._contexts = [
            Automaton.compile([apply_flags(rule, rule.context)]) for rule in rules
        ]
        self._secrets = [
            Automaton.compile([apply_flags(rule, build_secret_pattern(rule))])
            for rule in rules
        ]
        if any(automaton.match_ends(b"", 0) for automaton in self._secrets):
            raise ValueError("A secret cannot be empty.")

    def find(self, texts: pa.Array) -> pa.ListArray:
        bounds, data = arrays.from_string_array(texts)
        data = np.insert(data, bounds[1:], SEPARATOR)
        bounds = bounds + np.arange(len(bounds))
        starts, rule_indices, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        text_starts = bounds[np.searchsorted(bounds, starts, "right") - 1]
        positions = arrays.count_code_points(
            data, text_starts, np.stack([starts, ends])
        ).astype(np.int32)
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_indices
        )
        spans = pa.StructArray.from_arrays(
            [kinds, *positions], ["kind", "start", "end"]
        )
        return arrays.to_list_array(np.searchsorted(starts, bounds), spans)

    def redact(self, texts: pa.Array, placeholder: str) -> pa.StringArray:
        """Return the redacted texts, with null for texts that contain no secrets."""
        redacted = [None] * len(texts)
        for row, spans in enumerate(self.find(texts).to_pylist()):
            if spans:
                starts, ends = arrays.merge_spans(
                    [span["start"] for span in spans], [span["end"] for span in spans]
                )
                text = texts[row].as_py()
                redacted[row] = placeholder.join(
                    text[start:end] for start, end in zip([0, *ends], [*starts, None])
                )
        return pa.array(redacted, pa.string())

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_index, end)`` for each match, using byte offsets."""
        states = self._starts.states(data[::-1])[::-1]
        match_starts = np.flatnonzero((self._starts.accepts != 0)[states])
        rule_masks = self._starts.accepts[states[match_starts]]
        text = data.tobytes()
        for rule_index, rule in enumerate(self._rules):
            end = 0
            for offset in match_starts[rule_masks >> rule_index & 1 == 1].tolist():
                if offset >= end:
                    start, end = self._follow(rule_index, text, offset)
                    if end - len(rule.ending) - start >= rule.min_length:
                        yield (
                            (offset, rule_index, end)
                            if self._whole_matches
                            else (start, rule_index, end - len(rule.ending))
                        )

    def _follow(self, rule_index: int, text: bytes, offset: int) -> tuple[int, int]:
        """Return the end offsets of the context and the full match starting at ``offset``, matching both greedily."""
        starts = reversed(self._contexts[rule_index].match_ends(text, offset))
        return next(
            (start, ends[-1])
            for start in starts
            if (ends := self._secrets[rule_index].match_ends(text, start))
        )
