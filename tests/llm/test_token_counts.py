import os
from collections import defaultdict

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.token_counts import TokenLedger
from footfall.llm.vocabulary import load_vocabulary
from footfall.sinks.tables import AppendTable, SnapshotTable
from tests.llm.corpus import make_documents_df, generate_text, read_stored_rows
from tests.support import make_df, collect_rows

INITIAL_ROWS = [
    (1, generate_text(1, 50), "en", "web"),
    (2, generate_text(2, 9000), "en", "web"),
    (3, None, None, "web"),
    (4, "", "de", None),
    (5, "twice", "fr", "books"),
    (5, "twice", "fr", "books"),
    (None, "no id", "en", "web"),
]


@pytest.fixture(scope="module")
def old():
    return load_vocabulary()


@pytest.fixture(scope="module")
def new():
    return load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )


def reference_token_counts(rows, vocabulary):
    totals = defaultdict(int)
    for _, text, lang, source in rows:
        counts = 1, len(vocabulary.encode(text or "")), len((text or "").encode())
        totals[source, lang, vocabulary.version] += np.array(counts)
    return {(*group_key, *counts.tolist()) for group_key, counts in totals.items()}


def test_totals_are_correct_after_upserts_deletes_and_replays(
    spark, tmp_path, old, new
):
    ledger = TokenLedger(spark, tmp_path)
    ledger.commit("first", make_documents_df(spark, INITIAL_ROWS), [old, new])
    assert set(collect_rows(ledger.totals())) == reference_token_counts(
        INITIAL_ROWS, old
    ) | reference_token_counts(INITIAL_ROWS, new)

    upsert_rows = [(1, generate_text(3, 20), "es", "news"), (6, "added", "en", "web")]
    deletes_df = make_df(spark, [(5,), (5,), (99,), (None,)], "doc_id BIGINT")
    ledger.commit("second", make_documents_df(spark, upsert_rows), [new], deletes_df)
    remaining = [row for row in INITIAL_ROWS if row[0] != 5]
    expected = reference_token_counts(remaining, old) | reference_token_counts(
        remaining[1:] + upsert_rows, new
    )
    assert set(collect_rows(ledger.totals())) == expected

    reopened_ledger = TokenLedger(spark, tmp_path)
    reopened_ledger.commit("first", make_documents_df(spark, INITIAL_ROWS), [old, new])
    reopened_ledger.commit("deleted-again", deletes=deletes_df)
    assert set(collect_rows(reopened_ledger.totals())) == expected


def test_retry_after_partial_commit_counts_batch_once(
    spark, tmp_path, old, monkeypatch
):
    def fail_publish(*_):
        raise OSError("lost")

    ledger = TokenLedger(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotTable, "publish", fail_publish)
        ledger.commit("first", make_documents_df(spark, INITIAL_ROWS), [old])
    assert collect_rows(ledger.totals()) == []
    ledger.commit("first", make_documents_df(spark, INITIAL_ROWS), [old])
    assert set(collect_rows(ledger.totals())) == reference_token_counts(
        INITIAL_ROWS, old
    )


def test_compacted_batches_are_not_reread_or_double_counted(
    spark, tmp_path, old, monkeypatch
):
    ledger = TokenLedger(spark, tmp_path, settle_every=2)
    updated_row = (1, "short", "es", "news")
    ledger.commit("first", make_documents_df(spark, INITIAL_ROWS), [old])
    ledger.commit("second", make_documents_df(spark, [updated_row]), [old])

    batches_read = set()
    original_read = AppendTable.read
    monkeypatch.setattr(
        AppendTable,
        "read",
        lambda *args: batches_read.add(args[1]) or original_read(*args),
    )
    ledger.commit("first", make_documents_df(spark, INITIAL_ROWS), [old])
    ledger.commit("third", deletes=make_df(spark, [(1,), (5,)], "doc_id BIGINT"))
    assert batches_read == {"third"}
    remaining = [row for row in INITIAL_ROWS if row[0] not in (1, 5)]
    assert set(collect_rows(ledger.totals())) == reference_token_counts(remaining, old)


def test_sample_matches_reference_counts(spark, sample_dir, old):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text", "lang", "source")
    assert set(
        collect_rows(queries.token_totals(spark, sample_dir))
    ) == reference_token_counts(rows, old)
