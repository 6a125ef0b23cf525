"""Pipeline that turns raw documents into packed training sequences using the ``flatworth.llm`` operators.

Each stage consumes the full output of the previous one and is materialized as Parquet before the next starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.llm import jaccard, packing, passages, secrets, toxicity
from flatworth.llm.queries import read_dataset
from flatworth.llm.tasks import ScratchSpace

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labelled data in ``sf_dir``. Null or empty text scores as clean."""
    model = toxicity.ToxicityModel.fit(
        read_dataset(spark, sf_dir, "documents"), read_dataset(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Keeps one row per cluster, the one with the smallest id. Documents with no words are always kept.
    """
    return jaccard.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50 or more words. Drop a document only if this removes all its words."""
    deduped_df = passages.remove_repeated_passages(
        docs.select(*DOCUMENT_COLUMNS), min_words=50
    )
    return _recompute_n_chars(
        deduped_df.filter((F.col("n_removed_words") == 0) | F.col("text").rlike(r"\S"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(secrets.redact_secrets(docs.select(*DOCUMENT_COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 words. Documents with no words use no capacity."""
    return packing.pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences. Empty input yields no rows.

    Stages ignore columns outside the document schema. Stage outputs are written to the shared directory, and all
    but the last are deleted when the run ends.
    """
    df = read_dataset(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            df = scratch.materialize(stage(spark, df, sf_dir))
        return ScratchSpace(spark).materialize(final_stage(spark, df, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
