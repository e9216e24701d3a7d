"""Pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage consumes the full output of the previous one. Stage outputs are materialized as Parquet
on shared storage, so losing an executor never recomputes an earlier stage. Every stage except the
last preserves its input columns, and all stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe, decontamination, language_id, simhash, substring_dedup
from footfall.llm.tables import DOCUMENTS, read_benchmark
from footfall.llm.vocabulary import load_vocabulary
from footfall.scratch import materialize, scratch_tables


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop unidentified documents.

    Drops null texts, texts with no letters, and texts whose script or spelling mostly matches no
    trained language. Closely related languages may pass. A missing label does not exclude a row.
    """
    return language_id.drop_unidentified(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest ID per cluster linked by Hamming distance <= 3.

    Exact duplicate rows are kept once, and all texts with no words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 35-word passage and drop documents left with no words.

    Null and empty texts pass through unchanged.
    """
    return substring_dedup.remove_repeats(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the benchmark table.

    Null and empty texts are kept. Nothing is dropped if the benchmark is empty.
    """
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning ``token_ids``, ``n_tokens`` and the decoded ``text``.

    ``doc_id``, ``lang`` and ``source`` are kept. A null text has no tokens and decodes as empty.
    """
    vocabulary = load_vocabulary()
    encoded = bpe.encode(docs, vocabulary, keep=("doc_id", "lang", "source"))
    return bpe.decode(encoded, vocabulary).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table. Only the final stage's output is retained."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as materialize_temp:
        for _, stage in cleaning_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
