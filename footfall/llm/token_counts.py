"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch is appended to a ledger once, with a positive entry for each new document version and a
negative entry (retraction) for each replaced or deleted one. Totals are additive, so a batch only
adds the sum of its own entries and unchanged documents are never re-tokenized. Entries are
periodically compacted into per-document balances, sorted by id, so looking up the rows a batch
replaces does not slow down as batches accumulate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe
from footfall.llm.text import null_to_empty
from footfall.llm.vocabulary import Vocabulary
from footfall.operators.frames import union_all
from footfall.scratch import scratch_tables
from footfall.sinks.tables import AppendTable, SnapshotTable

GROUPS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
TOTALS_SCHEMA = (
    "source STRING, lang STRING, tokenizer_version STRING, "
    "n_docs BIGINT, n_tokens BIGINT, n_bytes BIGINT"
)
ENTRY_SCHEMA = f"doc_id BIGINT, {TOTALS_SCHEMA}"


class TokenLedger:
    """A token ledger and its totals on shared storage. Supports only one writer at a time.

    Entries are compacted into the balances table every ``settle_every`` batches.
    """

    def __init__(self, spark: SparkSession, path: str, settle_every: int = 32) -> None:
        self._spark = spark
        self._settle_every = settle_every
        self._entries = AppendTable(spark, f"{path}/entries", ENTRY_SCHEMA)
        self._balances = SnapshotTable(spark, f"{path}/balances", ENTRY_SCHEMA)
        self._totals = SnapshotTable(spark, f"{path}/totals", TOTALS_SCHEMA)

    def totals(self) -> DataFrame:
        """Return one row per non-empty group, including groups with a null source or language."""
        return self._totals.read()

    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        vocabularies: Sequence[Vocabulary] = (),
        deletes: DataFrame | None = None,
    ) -> None:
        """Apply a batch idempotently. Retrying is safe, even after a crash or later batches.

        ``upserts`` (``doc_id, text, lang, source``) are tokenized with each vocabulary and replace
        the existing counts for the same ids and tokenizer versions. ``deletes`` (``doc_id``) are
        applied first and remove documents across all tokenizer versions; unknown ids are ignored.

        Null text counts as a document with zero tokens. Rows with duplicate ids in a batch are all
        counted and are replaced together. Rows with a null id are counted, but can never be
        updated or deleted.
        """
        if upserts is not None and not vocabularies:
            raise ValueError("upserts need at least one vocabulary to be counted with")
        if not self._entries.has(batch_id):
            vocab_by_version = {
                vocabulary.version: vocabulary for vocabulary in vocabularies
            }
            with scratch_tables(self._spark) as checkpoint:
                entries = [
                    self._retractions(
                        checkpoint(self._touched(upserts, deletes)), [*vocab_by_version]
                    )
                ]
                if upserts is not None:
                    entries += [
                        _build_insert_entries(upserts, vocabulary)
                        for vocabulary in vocab_by_version.values()
                    ]
                self._entries.append(
                    union_all(entries).sortWithinPartitions("doc_id"), batch_id
                )
        self._roll_up()
        self._settle()

    def _touched(
        self, upserts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        """Return the distinct ids in a batch, with a ``gone`` flag marking deletes."""
        empty_df = self._entries.no_rows()
        flagged_ids = [
            (empty_df if df is None else df).select(
                "doc_id", F.lit(is_deleted).alias("gone")
            )
            for df, is_deleted in ((upserts, False), (deletes, True))
        ]
        return union_all(flagged_ids).groupBy("doc_id").agg(F.max("gone").alias("gone"))

    def _retractions(self, changed_ids: DataFrame, versions: list[str]) -> DataFrame:
        # Filter on the batch's id range so the scan can skip files outside it.
        min_id, max_id = changed_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        stale_entries = (
            self._with_pending(self._balances)
            .filter(F.col("doc_id").between(min_id, max_id))
            .join(changed_ids, "doc_id")
            .filter(F.col("gone") | F.col("tokenizer_version").isin(versions))
        )
        return _aggregate_net_totals(stale_entries, "doc_id").withColumns(
            {name: -F.col(name) for name in MEASURES}
        )

    def _roll_up(self) -> None:
        """Atomically add all pending batches to the totals and mark them as applied."""
        if self._pending(self._totals):
            self._totals.publish(
                _aggregate_net_totals(self._with_pending(self._totals)),
                self._entries.loads(),
            )

    def _settle(self) -> None:
        """Atomically compact pending batches into the balances once enough have accumulated."""
        if len(self._pending(self._balances)) >= self._settle_every:
            balances = _aggregate_net_totals(
                self._with_pending(self._balances), "doc_id"
            ).orderBy("doc_id")
            self._balances.publish(balances, self._entries.loads())

    def _pending(self, snapshot: SnapshotTable) -> list[str]:
        return sorted(set(self._entries.loads()) - set(snapshot.loads()))

    def _with_pending(self, snapshot: SnapshotTable) -> DataFrame:
        return union_all(
            [snapshot.read(), *map(self._entries.read, self._pending(snapshot))]
        )


def _build_insert_entries(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    docs_with_size = docs.select(
        "doc_id", "source", "lang", "text", n_bytes.alias("n_bytes")
    )
    passthrough_cols = ("doc_id", "source", "lang", "n_bytes")
    return bpe.encode(docs_with_size, vocabulary, keep=passthrough_cols).select(
        *passthrough_cols,
        F.lit(vocabulary.version).alias("tokenizer_version"),
        F.lit(1).cast("long").alias("n_docs"),
        F.size("token_ids").cast("long").alias("n_tokens"),
    )


def _aggregate_net_totals(entries: DataFrame, *extra_keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in MEASURES]
    return entries.groupBy(*extra_keys, *GROUPS).agg(*sums).filter(F.col("n_docs") != 0)
