"""Round-trip audit of formatted conversations, to verify that formatting is lossless and the loss mask is correct."""

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.llm.chat import extract_loss_texts, parse_turns
from flatworth.llm.tasks import Batches

_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
_TEXTS = ("turns", "loss")
_COUNTS = ("n_turns", "loss_chars", "formatted_chars")


def audit_conversations(samples: DataFrame) -> DataFrame:
    """Parse samples in the ``INSTRUCT`` format and compute counts and SHA-256 digests per ``conv_id``.

    ``turns_sha256`` covers every turn's role and text, each followed by a newline. ``loss_sha256`` covers the text
    in the loss mask. Partial digests cannot be combined, so the parts of a long conversation are hashed
    incrementally, in order.
    """
    samples = samples.withColumn("conv_id", F.col("conv_id").cast("long"))
    digest_cols = {f"{name}_sha256": F.sha2(name, 256) for name in _TEXTS}
    unsplit_df = (
        _parse_samples(samples.filter("part IS NULL"))
        .withColumns(digest_cols)
        .select("conv_id", *_COLUMNS)
    )
    parts_df = (
        _parse_samples(samples.filter("part IS NOT NULL"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_df.union(
        parts_df.mapInArrow(_digest_parts, unsplit_df.schema.toNullable())
    )


def _parse_samples(samples: DataFrame) -> DataFrame:
    formatted = F.col("formatted")
    loss_text = F.concat_ws("", extract_loss_texts(formatted, F.col("loss_spans")))
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    counts = F.size("turns"), F.length("loss"), F.length(formatted)
    return samples.withColumns(
        {"turns": parse_turns(formatted), "loss": loss_text}
    ).select(
        "conv_id",
        "part",
        F.concat_ws("", lines).alias("turns"),
        "loss",
        *(count.cast("long").alias(name) for name, count in zip(_COUNTS, counts)),
    )


def _digest_parts(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
        metrics, hashers = dict.fromkeys(_COUNTS, 0), {
            name: hashlib.sha256() for name in _TEXTS
        }
        for part in parts:
            metrics = {name: metrics[name] + part[name] for name in _COUNTS}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        metrics |= {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield pa.record_batch(
            {"conv_id": [conv_id], **{name: [metrics[name]] for name in _COLUMNS}}
        )
