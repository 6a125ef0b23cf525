"""Compression-based toxicity scoring: a window is flagged if it compresses better with the toxic dictionary.

Texts are compressed at word level, as one eight-byte code per case-folded word. At character level, spurious
substring matches outweigh the few toxic words. Each class's zstandard dictionary is trained to hold that class's
discriminative words. A window's gain is its compressed size with the ordinary dictionary minus its size with the
toxic one. A logistic regression, calibrated out of fold, maps the window counts at each gain threshold to a
probability.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from flatworth.llm.arrays import lengths_to_offsets
from flatworth.llm.columns import unique_column_name, sanitize_text
from flatworth.llm.tasks import batch_udf
from flatworth.llm.words import WordOffsets, ngram_hashes
from flatworth.schemas import BIGINT, DOUBLE, build_schema
from flatworth.sources.frames import create_small_df
from flatworth.sources.scratch import ScratchDir

ORDINARY, TOXIC = 0, 1

# Lower-cases A-Z and turns ASCII punctuation into spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_WINDOW_WORDS = 16
# Gain thresholds: bytes saved by about one, two and three dictionary words in a window.
_GAINS = (3, 8, 16)
# A discriminative word needs this document frequency in its class and this frequency ratio to the other class.
_LEAST_DOCUMENTS, _LEAST_RATIO = 3, 20
_FOLDS, _RIDGE = 3, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The ordinary and toxic compression dictionaries, and the logistic calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 6_000,
        sample_bytes: int = 24 << 20,
    ) -> Self:
        """Train on the ``text`` of ``docs``, joined on ``doc_id`` to the ``labels`` whose ``toxic`` is 0 or 1.

        Up to ``sample_rows`` whole texts, totalling at most ``sample_bytes``, are sampled per class by hash and
        reweighted to the class's share of the labels. Conflicting labels resolve to toxic, null ids and labels
        are ignored, and duplicates count once. A class with no examples gets an empty dictionary; with no
        examples at all, nothing is classified as toxic.
        """
        labels = labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").isin(ORDINARY, TOXIC)
        )
        labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        class_sizes = dict(labels.groupBy("toxic").count().collect())
        texts, classes = _deduplicate_sample(
            _sample(docs, labels, sample_rows, sample_bytes)
        )

        fold_ids = np.arange(len(texts)) % _FOLDS
        features = np.zeros((len(texts), 2 + 2 * len(_GAINS)))
        for held_out in (fold_ids == i for i in range(_FOLDS)):
            dictionaries = _train_dictionaries(texts[~held_out], classes[~held_out])
            features[held_out] = _CompressionScorer(dictionaries).evidence(
                texts[held_out]
            )
        sample_counts = np.bincount(classes, minlength=2)
        sample_weights = np.array(
            [class_sizes[label] / sample_counts[label] for label in classes.tolist()]
        )
        weights = _calibrate(
            features,
            classes,
            sample_weights * len(texts) / max(sample_weights.sum(), 1),
        )
        return cls(_train_dictionaries(texts, classes), tuple(weights.tolist()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame that can be stored like any other table."""
        schema = build_schema(
            dictionaries=ArrayType(BinaryType()), weights=ArrayType(DOUBLE)
        )
        return create_small_df(spark, schema, [asdict(self)])

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Self:
        row = model_df.first()
        return cls(tuple(map(bytes, row.dictionaries)), tuple(row.weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that ``text`` is toxic, based on all its windows.

    The score depends only on the text, so identical texts score the same. A null or empty text is scored as
    having no flagged windows. Returns one row per input row.
    """

    def create_scorer():
        scorer = _CompressionScorer(model.dictionaries)
        return lambda texts: pa.array(
            _logistic(
                (scorer.evidence(_encode_words(texts)) * model.weights).sum(axis=1)
            )
        )

    return docs.withColumn(
        output_col,
        batch_udf(docs.sparkSession, create_scorer, "double")(sanitize_text()),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _encode_words(texts: pa.Array) -> list[np.ndarray]:
    words = WordOffsets(texts, _NORMALISATION_TABLE)
    codes = words.hashes()
    return [codes[start:end] for start, end in pairwise(words.bounds.tolist())]


def _sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[pa.RecordBatch]:
    """Return batches of sampled texts and their classes in hash order.

    Sizes are collected first so that only texts within the byte budget are fetched.
    """
    hashed_df = labels.withColumn("draw", F.xxhash64("doc_id"))
    ordinary, toxic = (
        hashed_df.filter(F.col("toxic") == c).orderBy("draw").limit(max_rows)
        for c in (ORDINARY, TOXIC)
    )
    candidates = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(ordinary.union(toxic)), "doc_id"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        candidates = scratch.materialize(
            candidates.groupBy("draw", "toxic").agg(F.max("text").alias("text"))
        )
        remaining_bytes = [max_bytes, max_bytes]
        selected = []
        for doc_hash, label, size in sorted(
            candidates.select("draw", "toxic", F.octet_length("text")).collect()
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected.append({"draw": doc_hash})
        sample = candidates.join(
            F.broadcast(
                create_small_df(docs.sparkSession, build_schema(draw=BIGINT), selected)
            ),
            "draw",
        )
        return sample.toArrow().sort_by("draw").to_batches(max_chunksize=256)


def _deduplicate_sample(
    sample: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return word codes and classes, keeping the first text per MinHash within each class.

    Otherwise, rare words repeated across near-duplicates could be learned as toxic.
    """
    unique_by_class = {ORDINARY: {}, TOXIC: {}}
    for batch in sample:
        for codes, label in zip(
            _encode_words(batch["text"]), batch["toxic"].to_pylist()
        ):
            min_hash = (
                ngram_hashes(codes, min(len(codes), 5)).min() if len(codes) else None
            )
            unique_by_class[label].setdefault(min_hash, codes)
    texts = np.fromiter(
        (codes for by_hash in unique_by_class.values() for codes in by_hash.values()),
        object,
    )
    return texts, np.repeat(
        list(unique_by_class), [len(by_hash) for by_hash in unique_by_class.values()]
    )


def _train_dictionaries(texts: np.ndarray, classes: np.ndarray) -> tuple[bytes, bytes]:
    def collect_class_words(label: int) -> np.ndarray:
        distinct_per_doc = (
            np.unique_counts(codes).values for codes in texts[classes == label]
        )
        return np.sort(np.concatenate([np.empty(0, np.uint64), *distinct_per_doc]))

    def select_discriminative_words(target: np.ndarray, other: np.ndarray) -> bytes:
        words, target_counts = np.unique_counts(target)
        other_counts = np.searchsorted(other, words, "right") - np.searchsorted(
            other, words
        )
        meets_ratio = target_counts * len(other) >= _LEAST_RATIO * (
            other_counts + 0.5
        ) * len(target)
        return words[(target_counts >= _LEAST_DOCUMENTS) & meets_ratio].tobytes()

    ordinary = collect_class_words(ORDINARY)
    toxic = collect_class_words(TOXIC)
    return select_discriminative_words(ordinary, toxic), select_discriminative_words(
        toxic, ordinary
    )


class _CompressionScorer:
    """Extracts features by compressing each window with both dictionaries."""

    def __init__(self, dictionaries: Sequence[bytes]):
        # These parameters leave literals uncompressed, so only matches affect a window's compressed size.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=7,
            hash_log=17,
            window_log=17,
        )
        self._compressors = []
        for content in dictionaries:
            # Padding is needed because zstandard does not search the last bytes of a dictionary or input for matches.
            dictionary = zstandard.ZstdCompressionDict(
                b"\1" * 8 + content + b"\1" * 8, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )

    def evidence(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return features per text: intercept, length, and the count and fraction of windows reaching each gain."""
        # The leading zeros keep zstandard from storing a window uncompressed when it saves only a few bytes.
        prefix = bytes(32)
        padding = bytes(8)
        size = 8 * _WINDOW_WORDS
        compress_ordinary, compress_toxic = (
            compressor.compress for compressor in self._compressors
        )
        gains, n_windows = [], []
        for codes in map(np.ndarray.tobytes, texts):
            windows = [
                prefix + codes[offset : offset + size] + padding
                for offset in range(0, len(codes) or 1, size)
            ]
            gains += [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
            n_windows.append(len(windows))
        hits = np.add.reduceat(
            np.array(gains)[:, None] >= _GAINS,
            lengths_to_offsets(n_windows)[:-1],
            dtype=np.int64,
        )
        n_windows = np.array(n_windows)[:, None]
        return np.hstack(
            [
                np.ones_like(n_windows),
                np.log(n_windows),
                np.log1p(hits),
                np.sqrt(hits / n_windows),
            ]
        )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(
    features: np.ndarray, classes: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, regularized towards always predicting non-toxic."""
    identity = np.eye(features.shape[1])
    weights = prior = -2 * identity[0]
    for _ in range(200):
        probs = _logistic(features @ weights)
        gradient = features.T @ (sample_weights * (classes - probs)) - _RIDGE * (
            weights - prior
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + _RIDGE * identity
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return weights
