"""End-to-end tests that chain the corpus CLI commands, feeding each output to the next command."""

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from flatworth.llm.cli import main
from flatworth.llm.toxicity import ToxicityModel


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Run a CLI command and read its output. A leading ``@`` expands to ``tmp_path``, ``%`` to the data directory."""

    def run_command(command: str) -> DataFrame:
        path_prefixes = {"@": f"{tmp_path}/", "%": f"{data_root}/sf0.001/"}
        argv = [path_prefixes.get(arg[0], arg[0]) + arg[1:] for arg in command.split()]
        main(argv)
        return spark.read.parquet(argv[2])

    return run_command


def test_chains_commands_from_documents_to_packed_tokens(
    spark, data_root, tmp_path, run
):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        for name in ("documents", "labels")
    )
    model_df = run("fit-toxicity %documents.parquet @model --labels %labels.parquet")
    assert ToxicityModel.from_frame(model_df) == ToxicityModel.fit(docs_df, labels_df)
    assert (
        run("drop-toxic %documents.parquet @none --model @model --threshold 0").count()
        == 0
    )
    assert (
        run("drop-toxic %documents.parquet @clean --model @model").count()
        > docs_df.count() / 2
    )
    # The password is a dummy test value.
    secret_df = spark.createDataFrame(
        [(-1, "my password: hunter22 !", "en", "test", 23)], docs_df.schema
    )
    secret_df.write.mode("append").parquet(str(tmp_path / "clean"))
    redacted_df = run("redact-secrets @clean @redacted --placeholder <gone>")
    assert redacted_df.filter("doc_id = -1").first().text == "my password: <gone> !"
    tokens_df = run(
        f"encode @redacted @tokens --tokenizer-file {os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    sequences = run(
        "pack @tokens @sequences --column token_ids --capacities 100 300"
    ).collect()
    assert {row.capacity for row in sequences} <= {100, 300}
    assert (
        sum(row.used for row in sequences)
        == tokens_df.selectExpr("sum(size(token_ids))").first()[0]
    )


def test_applies_policy_to_saved_ledger_and_rejects_overwrite(run):
    ledger_df = run("build-ledger %documents.parquet @ledger")
    result_df = run("apply-policy @ledger @judged --policy 1")
    assert (
        result_df.filter("kept").count() == ledger_df.filter("failures & 3 = 0").count()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("ablate-rules @ledger @ledger")


def test_loads_url_rules_from_file(spark, tmp_path, run):
    pages = [(1, "http://a.example/", False), (2, "http://b.example/", False)]
    spark.createDataFrame(pages, "page_id long, url string, bad boolean").write.parquet(
        str(tmp_path / "pages")
    )
    (tmp_path / "rules.json").write_text(
        json.dumps([{"verdict": "block", "host": "b.example", "path": "/"}])
    )
    result_df = run("judge-urls @pages @judged --rules-file @rules.json")
    assert dict(result_df.select("page_id", "verdict").collect()) == {
        1: "allow",
        2: "block",
    }


def test_format_chats_and_nearest_vectors_commands(run):
    chats_df = run("format-chats %conversations.parquet @chats --chat-format chatml")
    assert chats_df.first().formatted.startswith("<|im_start|>")
    neighbours_df = run(
        "nearest-vectors %embeddings.parquet @found --queries %embeddings.parquet --k 2"
    )
    assert {row.rank for row in neighbours_df.collect()} == {1, 2}
