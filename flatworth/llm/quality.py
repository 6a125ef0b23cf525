"""Evaluate document quality rules and record the results in a ledger of metrics and failure bitmasks.

Texts are read once, to build the ledger. Policies and ablations operate on its bitmasks, so evaluating another
policy does not rescan the corpus. Everything uses native Spark expressions, and building the ledger needs no shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.llm.columns import sanitize_text
from flatworth.llm.words import WORD_PATTERN

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Failure condition for each rule. A rule's position is its bit in stored ledgers, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
}
_RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


def build_rule_mask(rules: Iterable[str]) -> int:
    return sum(_RULE_BITS[rule] for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails none of the ``strict`` rules and at most ``tolerated`` of the ``lenient`` ones."""

    version: int
    strict: tuple[str, ...]
    lenient: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        n_lenient_failures = F.bit_count(
            failures.bitwiseAND(build_rule_mask(self.lenient))
        )
        return (failures.bitwiseAND(build_rule_mask(self.strict)) == 0) & (
            n_lenient_failures <= self.tolerated
        )


BASE_POLICY = Policy(1, ("too_short", "repetitive"))
CURRENT_POLICY = Policy(
    2,
    (*BASE_POLICY.strict, "symbol_heavy", "few_letters", "shouting"),
    ("repeated_lines", "odd_word_length", "trailing_off", "mostly_bullets"),
)


def build_ledger(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each input row's ``keys``, quality metrics for its full ``text``, and the ``failures`` bitmask.

    Only lines that contain a word are counted. ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in trigrams that occur more than once. Null text is treated as empty: all its
    metrics are 0 and it fails ``too_short``. Null keys and duplicate rows are preserved, other columns are
    ignored, and an empty input produces an empty ledger.
    """
    # Use a separate projection for each step so that its arrays are computed once, not on every reference.
    texts = docs.select(F.struct(*keys).alias("keys"), sanitize_text().alias("text"))
    tokenized = texts.select(
        "*",
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    with_trigrams = tokenized.withColumn("windows", _sorted_trigrams(F.col("words")))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_letters": F.length("text") - F.regexp_count("text", F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_ellipsis_lines": _count_lines(
            lambda line: F.right(F.rtrim(line), F.lit(4)).rlike(r"(\.\.\.|…)\s*$")
        ),
        "n_bullet_lines": _count_lines(lambda line: line.rlike(r"^\s*[-*•]")),
    }
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    # The generator blocks predicate pushdown, which would otherwise recompute each text's metrics many times.
    ledger = with_trigrams.select("keys.*", F.inline(F.array(metrics_struct)))
    failure_bits = (
        F.when(F.expr(condition), _RULE_BITS[rule]).otherwise(0)
        for rule, condition in RULES.items()
    )
    return ledger.withColumn("failures", sum(failure_bits).cast("long"))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to a ledger, overwriting the results of any earlier policy."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def ablate_rules(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return ablation statistics for each rule that at least one document fails.

    ``n_failed`` counts the documents that fail the rule, and ``n_regained`` counts the rejected documents that
    ``policy`` would keep without it. ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by
    all and by any of the failing documents, respectively.
    """
    rules = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.lit(bit).alias("bit"))
            for rule, bit in _RULE_BITS.items()
        )
    )
    failures = F.col("failures")
    other_failures = failures.bitwiseXOR(F.col("bit"))
    mask_counts = (
        ledger.groupBy("failures")
        .count()
        .select("*", F.inline(rules))
        .filter("failures & bit != 0")
    )
    return mask_counts.groupBy("rule").agg(
        F.sum("count").alias("n_failed"),
        F.sum(
            F.when(
                policy.keeps(other_failures) & ~policy.keeps(failures), F.col("count")
            ).otherwise(0)
        ).alias("n_regained"),
        F.bit_and(other_failures).alias("always_with"),
        F.bit_or(other_failures).alias("ever_with"),
    )


def _count_lines(predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter("lines", predicate))


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = F.size(words) - 2
    shifted = (
        F.slice(words, i + 1, count).alias(name)
        for i, name in enumerate(("first", "second", "third"))
    )
    return F.when(
        count > 0,
        F.sort_array(F.arrays_zip(*shifted, F.sequence(F.lit(1), count).alias("at"))),
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def matches_at(trigram: Column, index: Column) -> Column:
        other = F.get(trigrams, index)
        return (
            (trigram.second == other.second)
            & (trigram.third == other.third)
            & (trigram.first == other.first)
        )

    repeated = F.filter(
        trigrams,
        lambda trigram, i: matches_at(trigram, i - 1) | matches_at(trigram, i + 1),
    )
    positions = F.flatten(
        F.transform(
            repeated,
            lambda trigram: F.array(trigram.at, trigram.at + 1, trigram.at + 2),
        )
    )
    return F.coalesce(F.array_size(F.array_distinct(positions)), F.lit(0))
