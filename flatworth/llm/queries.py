"""Queries that run each operator on a full dataset with production settings. Each takes ``(spark, data_dir)``.

Queries with large outputs return counts and digests instead, which can be used to compare runs.
For a query ``name``, ``NAME_SQL`` is the DuckDB equivalent for the columns that can be expressed in SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.llm import (
    bpe,
    jaccard,
    packing,
    passages,
    prefix_forest,
    quality,
    secrets,
    toxicity,
    urls,
)
from flatworth.sources.datasets import dataset_path
from flatworth.sources.scratch import materialize

URL_RULES = (
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a single-file dataset, which may have only one row group, so expensive work uses every core."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if len(df.inputFiles()) == 1
        else df
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours in the full dataset for each embedding whose id is divisible by 50."""
    vectors = read_dataset(spark, data_dir, "embeddings")
    return prefix_forest.nearest_vectors(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 words."""
    return packing.pack_sequences(read_dataset(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    encoded = bpe.encode_texts(
        _repartition_for_parallelism(read_dataset(spark, data_dir, "documents")),
        tokenizer_path,
        packed=True,
    )
    return bpe.decode_tokens(encoded, tokenizer_path).select(
        "doc_id",
        F.expr("octet_length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs, labels = (
        read_dataset(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(
        docs, toxicity.ToxicityModel.fit(docs, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality ledger for all documents and evaluate it against the base and current policies."""
    ledger = materialize(
        quality.build_ledger(
            _repartition_for_parallelism(read_dataset(spark, data_dir, "documents"))
        )
    )
    evaluated = quality.apply_policy(ledger).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(F.col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split
), windows AS (
    SELECT doc_id, i, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM positions WINDOW text AS (PARTITION BY doc_id ORDER BY i)
), repeated AS (
    SELECT doc_id, i FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT i) AS n FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS i FROM repeated) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's rate of thin or junk pages."""
    return urls.judge_urls(
        urls.label_by_content(read_dataset(spark, data_dir, "pages")), URL_RULES
    )


URL_VERDICTS_SQL = f"""
WITH located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS written_host,
           translate(written_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)})
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard.jaccard_join(
        read_dataset(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, returning each document's remaining text and removed spans."""
    deduplicated = passages.remove_repeated_passages(
        read_dataset(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_removed_words", "removed_spans")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of full base-rule matches, plus all matches as ``kind:start:end``."""
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return secrets.find_secrets(
        read_dataset(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
