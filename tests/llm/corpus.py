"""Small test corpora. All texts are synthetic."""

import hashlib
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from footfall.llm.tables import DOCUMENTS
from tests.support import make_arrow_table, make_df

# Intermediate and output column names that may also appear in the input.
CONFLICTING_COLUMNS = (
    "doc key spans score fingerprint group start words count lane token_ids".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "12 345 !?",
    "ÉCOLE école İstanbul ǅ ß\u00a0no-break\u2003em\x85next\x1fsep",
    "nul\x00byte and 🙂 emoji 漢字かな \ufffd e\u0301",
    "it's we'll ''s <|endoftext|> don't  \n\n  end ",
]


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ner", "su", "tö", "vin", "da", "é", "Ru"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark, rows):
    """Build documents from ``(doc_id, text[, lang])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    ddl = ", ".join(
        [DOCUMENTS.schema, *(f"{name} STRING" for name in CONFLICTING_COLUMNS)]
    )
    return make_df(
        spark, [(*_document_row(*row), *CONFLICTING_COLUMNS) for row in rows], ddl
    )


def with_edge_case_rows(texts):
    """Assign IDs to the given and edge-case texts; add a duplicate row, duplicate ID and null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text("same id", 60)),
        (None, generate_text("no id", 60)),
    ]


def write_corpus(folder, texts=(), items=(), embeddings=()):
    rows = [_document_row(*row) for row in enumerate(texts)]
    vectors = pa.array([vector for _, vector in embeddings], pa.list_(pa.float32()))
    ids = pa.array([vec_id for vec_id, _ in embeddings], pa.int64())
    tables = {
        "documents": make_arrow_table(rows, DOCUMENTS.schema),
        "benchmark": make_arrow_table(items, "item_id BIGINT, text STRING"),
        "pages": make_arrow_table([], "page_id BIGINT, url STRING, html STRING"),
        "embeddings": pa.table({"vec_id": ids, "embedding": vectors}),
    }
    for name, table in tables.items():
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def read_stored_rows(data_dir, table, *columns):
    rows = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def flags_to_spans(flags):
    """Return a half-open ``(start, end)`` span for each maximal run of true flags."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(flags) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))


def flag_repeats_brute_force(sequences, ngram_size):
    """Flag each position in each sequence that is covered by a repeated n-gram, by brute force."""
    ngram_positions = {}
    for row, sequence in enumerate(sequences):
        for start in range(len(sequence) - ngram_size + 1):
            ngram_positions.setdefault(sequence[start : start + ngram_size], []).append(
                (row, start)
            )
    flags = [[False] * len(sequence) for sequence in sequences]
    for occurrences in ngram_positions.values():
        if len(occurrences) > 1:
            for row, start in occurrences:
                flags[row][start : start + ngram_size] = [True] * ngram_size
    return flags


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _document_row(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)
