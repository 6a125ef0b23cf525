"""CLI for the corpus operators. Each command reads one Parquet dataset and writes another, so they can be chained."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flatworth.llm import (
    bpe,
    chat,
    jaccard,
    packing,
    passages,
    prefix_forest,
    quality,
    secrets,
    toxicity,
    urls,
)
from flatworth.session import build_session

_CHAT_FORMATS = {"instruct": chat.INSTRUCT, "chatml": chat.CHATML}
_POLICIES = {
    policy.version: policy for policy in (quality.BASE_POLICY, quality.CURRENT_POLICY)
}


def _fit_toxicity(docs: DataFrame, labels: str) -> DataFrame:
    spark = docs.sparkSession
    return toxicity.ToxicityModel.fit(docs, spark.read.parquet(labels)).to_frame(spark)


def _drop_toxic(docs: DataFrame, model: str, threshold: float = 0.5) -> DataFrame:
    fitted_model = toxicity.ToxicityModel.from_frame(
        docs.sparkSession.read.parquet(model)
    )
    return toxicity.drop_toxic(docs, fitted_model, threshold)


def _apply_policy(
    ledger: DataFrame, policy: int = quality.CURRENT_POLICY.version
) -> DataFrame:
    return quality.apply_policy(ledger, _POLICIES[policy])


def _ablate_rules(
    ledger: DataFrame, policy: int = quality.CURRENT_POLICY.version
) -> DataFrame:
    return quality.ablate_rules(ledger, _POLICIES[policy])


def _judge_urls(pages: DataFrame, rules_file: Path | None = None) -> DataFrame:
    rules = (
        [urls.UrlRule(**rule) for rule in json.loads(rules_file.read_bytes())]
        if rules_file
        else []
    )
    return urls.judge_urls(
        pages if "bad" in pages.columns else urls.label_by_content(pages), rules
    )


def _format_chats(turns: DataFrame, chat_format: str = "instruct") -> DataFrame:
    return chat.format_conversations(turns, _CHAT_FORMATS[chat_format])


def _nearest_vectors(vectors: DataFrame, queries: str, k: int = 5) -> DataFrame:
    return prefix_forest.nearest_vectors(
        vectors.sparkSession.read.parquet(queries), vectors, k
    )


_COMMANDS = {
    "fit-toxicity": (_fit_toxicity, "Fit a toxicity model to the labelled documents."),
    "drop-toxic": (_drop_toxic, "Drop the documents that a fitted model finds toxic."),
    "build-ledger": (
        quality.build_ledger,
        "Measure every document and record the quality rules that it fails.",
    ),
    "apply-policy": (_apply_policy, "Mark the rows of a ledger that a policy keeps."),
    "ablate-rules": (
        _ablate_rules,
        "Count, from a ledger, the documents that each rule alone rejects.",
    ),
    "judge-urls": (
        _judge_urls,
        "Allow or block pages, by their column bad or else by their html.",
    ),
    "group-duplicates": (
        jaccard.jaccard_join,
        "Give each document its group of near duplicates.",
    ),
    "drop-duplicates": (
        jaccard.drop_near_duplicates,
        "Keep one document of each group of near duplicates.",
    ),
    "cut-passages": (
        passages.remove_repeated_passages,
        "Cut the passages that have occurred before.",
    ),
    "find-secrets": (secrets.find_secrets, "List the credentials in each document."),
    "redact-secrets": (secrets.redact_secrets, "Replace credentials by a placeholder."),
    "format-chats": (
        _format_chats,
        "Render the turns of conversations as training text with loss spans.",
    ),
    "encode": (bpe.encode_texts, "Add each document's token ids."),
    "decode": (bpe.decode_tokens, "Turn token ids back into text."),
    "pack": (
        packing.pack_sequences,
        "Pack texts or token ids into training sequences.",
    ),
    "nearest-vectors": (
        _nearest_vectors,
        "Find each query's nearest vectors by cosine.",
    ),
}
# Operator parameters listed here are exposed as CLI options, with defaults taken from the function signature.
_OPTIONS = {
    "labels": {"help": "Parquet dataset of doc_id and toxic"},
    "model": {"help": "output of fit-toxicity"},
    "threshold": {"type": float, "help": "least score or similarity that counts"},
    "policy": {
        "type": int,
        "choices": sorted(_POLICIES),
        "help": "version of the policy",
    },
    "rules_file": {
        "type": Path,
        "help": "JSON list of objects with verdict, host and path",
    },
    "shingle_words": {"type": int, "help": "words per shingle"},
    "min_words": {"type": int, "help": "words of the shortest passage to cut"},
    "placeholder": {"help": "text to put in place of a secret"},
    "chat_format": {
        "choices": sorted(_CHAT_FORMATS),
        "help": "template and control strings",
    },
    "tokenizer_file": {"help": "JSON file of a byte-level BPE tokenizer"},
    "column": {"help": "column of texts or of token arrays"},
    "capacities": {"type": int, "nargs": "+", "help": "permitted sequence lengths"},
    "queries": {"help": "Parquet dataset of vec_id and embedding"},
    "k": {"type": int, "help": "neighbours per query"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m flatworth.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (operator, summary) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument("input", help="Parquet dataset to read")
        subparser.add_argument(
            "output", help="folder to write, which must not exist yet"
        )
        for option, parameter in inspect.signature(operator).parameters.items():
            if option in _OPTIONS:
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option], **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    operator, input_path, output_path = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    spark = SparkSession.getActiveSession() or build_session()
    operator(spark.read.parquet(input_path), **options).write.parquet(output_path)
