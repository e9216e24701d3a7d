"""Queries that run each operator on its default table.

Large outputs are reduced to counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    bpe,
    decontamination,
    language_id,
    licenses,
    simhash,
    substring_dedup,
    suffix_dedup,
    url_filter,
    vector_search,
)
from footfall.llm.license_rules import Priority
from footfall.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES, read_benchmark
from footfall.llm.text import WHITESPACE_TOKENIZER, total_span_length
from footfall.llm.token_counts import TokenLedger
from footfall.llm.url_filter import ALLOW, BLOCK, Propagation, Rule
from footfall.llm.vocabulary import load_vocabulary
from footfall.scratch import materialize
from footfall.session import new_work_dir

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
URL_PROPAGATION = Propagation(domain_share=0.2)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    vocabulary = load_vocabulary(tokenizer)
    encoded = bpe.encode(DOCUMENTS.read(spark, data_dir), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _digest(F.col("token_ids").cast("ARRAY<STRING>"), ",").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language_id.identify(
        docs, language_id.train(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and the first and last generic phrase offsets."""
    scanned = licenses.scan_licenses(DOCUMENTS.read(spark, data_dir))
    phrases = F.filter("detections", lambda hit: hit.priority == Priority.PHRASE.value)
    return scanned.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        _array_size("phrases").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    return url_filter.classify_pages(
        PAGES.read(spark, data_dir), URL_RULES, URL_PROPAGATION
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once in the corpus."""
    return suffix_dedup.find_repeats(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        (F.length("kept") + total_span_length("spans")).alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM positions
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, size = 35 AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word sequences that occur more than once in the corpus."""
    deduplicated = substring_dedup.find_repeats(DOCUMENTS.read(spark, data_dir))
    return deduplicated.withColumn(
        "words", WHITESPACE_TOKENIZER.of(F.col("kept"))
    ).select(
        "doc_id",
        (F.size("words") + total_span_length("spans")).alias("n_words"),
        total_span_length("spans").alias("n_removed"),
        _digest(F.col("words"), " ").alias("kept_sha256"),
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """Commit all documents to a token ledger and return its totals by source and language."""
    ledger = TokenLedger(spark, job_dir or new_work_dir(spark, "ledger"))
    ledger.commit(
        "documents", DOCUMENTS.read(spark, data_dir), [load_vocabulary(tokenizer)]
    )
    return ledger.totals()


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), sizes AS (
    SELECT list(DISTINCT least(len(words), 10)) AS sizes FROM texts WHERE is_item AND len(words) > 0
), sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 10)], (SELECT sizes FROM sizes))) AS size
    FROM texts WHERE len(words) > 0
), windows AS (
    SELECT doc_id, item_id, is_item, size, unnest(range(len(words) - size + 1)) AS place,
           unnest([array_to_string(words[i + 1:i + size], ' ')
                   FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM sized
), hits AS (
    SELECT doc.doc_id, item.item_id::VARCHAR AS item,
           unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE NOT is_item
GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect contamination by matching each document's 10-word windows against benchmark items."""
    docs = DOCUMENTS.read(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        _digest(F.col("item_ids"), ",").alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10
"""


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_stride: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the top ``k`` embeddings by inner product for each ID divisible by ``query_stride``."""
    vector = vector_search.fixed_point("embedding", scale).alias("vector")
    vectors = EMBEDDINGS.read(spark, data_dir).select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % query_stride == 0).toDF(
        "query_id", "vector"
    )
    return vector_search.top_k(
        materialize(vector_search.build_index(vectors)), queries, k
    )


def _array_size(col_name: str) -> Column:
    return F.size(col_name).cast("long")


def _digest(strings: Column, separator: str) -> Column:
    return F.sha2(F.array_join(strings, separator), 256)
