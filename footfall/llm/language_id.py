"""Word-based language identification with character n-gram backoff for unseen words.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word gets the mean score of its known character 5-grams, backing off to
4-grams and so on down to unigrams (Jauhiainen, Lindén and Jauhiainen, "HeLI", VarDial 2016).
Words are lower-cased runs of Unicode letters and marks.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import expand_ranges
from footfall.llm.tasks import Columns, map_batches, map_column
from footfall.llm.text import null_to_empty
from footfall.scratch import scratch_tables

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 5
# A feature's ``order`` is its n-gram length, or this value for a whole word.
WHOLE_WORD_ORDER = 0
# Limits on the number of model entries and on the characters per entry.
MAX_FEATURES = 2_000_000
MAX_WORD_LENGTH = 32
# At this score the top language is as likely as all others combined.
MIN_SCORE = 0.5
# Minimum feature coverage of a text, relative to that expected for its predicted language.
MIN_FIT = 0.4
# The n-gram orders that check a text's script and spelling, each mapped to a pseudocount of known
# words added to every text, since a few unusual spellings say little about its language.
FIT_CREDITS = {1: 0, 4: 5}

_COUNTS_SCHEMA = "order INT, lang STRING, feature STRING, n BIGINT"


@dataclass(frozen=True)
class _FeatureIndex:
    """Inverted index from the features of one order to the languages they occur in.

    A gain is a feature's log frequency minus the penalty score for an unknown feature. A language's
    ``coverage`` is the expected fraction of features in held-out text that are in its vocabulary.
    """

    names: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    coverage: np.ndarray

    def mean_gains(
        self, features: pa.Array, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of known features per word and language, or 0 if there are none."""
        feature_ids = pc.index_in(features, self.names).fill_null(-1).to_numpy()
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        starts = self.offsets[feature_ids]
        match_ids, entry_ids = expand_ranges(
            starts, self.offsets[feature_ids + 1] - starts
        )
        flat_indices = word_ids[match_ids] * shape[1] + self.languages[entry_ids]
        totals = np.bincount(
            flat_indices, self.gains[entry_ids], shape[0] * shape[1]
        ).reshape(shape)
        return (
            totals / np.maximum(np.bincount(word_ids, minlength=shape[0]), 1)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    features: tuple[_FeatureIndex, ...]

    def predict(self, texts: pa.Array, min_fit: float = 0.0) -> Columns:
        """Return ``lang_pred`` and ``score`` for a batch of non-null texts.

        The score is only relative to the other languages. A text below ``min_fit`` is ``und``.
        """
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        row_ids, words = _extract_words(texts)
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        lang_gains = self._word_gains(encoded.dictionary).T
        totals = np.array(
            [np.bincount(row_ids, gains[codes], len(texts)) for gains in lang_gains]
        )
        # Words are far from independent, so logits scale with the square root of the word count.
        logits = totals / np.sqrt(
            np.maximum(np.bincount(row_ids, minlength=len(texts)), 1)
        )
        scores = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        predictions = pa.array(self.languages).take(logits.argmax(axis=0))
        is_identified = pc.match_substring_regex(texts, r"\pL")
        if min_fit:
            meets_min_fit = self._fits(row_ids, encoded, logits.argmax(axis=0), min_fit)
            is_identified = pc.and_(is_identified, meets_min_fit)
        return {
            "lang_pred": pc.if_else(is_identified, predictions, UNDETERMINED),
            "score": pc.if_else(is_identified, scores, 0.0),
        }

    def _fits(
        self,
        row_ids: np.ndarray,
        words: pa.DictionaryArray,
        lang_ids: np.ndarray,
        min_fit: float,
    ) -> np.ndarray:
        """Check whether each text reaches ``min_fit`` times its language's expected coverage.

        A known word counts as fully covered, and an OOV word by its fraction of known n-grams.
        Gains cannot be used here: gibberish backs off to unigrams, which have the highest gains.
        """
        is_known = pc.is_in(words.dictionary, self.features[WHOLE_WORD_ORDER].names)
        oov_ids = np.flatnonzero(~is_known.to_numpy(zero_copy_only=False))
        codes = words.indices.to_numpy()
        n_words = np.bincount(row_ids, minlength=len(lang_ids))
        meets_min_fit = np.ones(len(lang_ids), bool)
        word_coverage = np.ones(len(is_known))
        if not len(oov_ids):
            return meets_min_fit
        for order, pseudocount in FIT_CREDITS.items():
            index = self.features[order]
            word_ids, ngrams = _extract_ngrams(words.dictionary.take(oov_ids), order)
            is_known_ngram = pc.is_in(ngrams, index.names).to_numpy(
                zero_copy_only=False
            )
            n_ngrams = np.maximum(np.bincount(word_ids, minlength=len(oov_ids)), 1)
            word_coverage[oov_ids] = (
                np.bincount(word_ids, is_known_ngram, len(oov_ids)) / n_ngrams
            )
            n_covered = np.bincount(row_ids, word_coverage[codes], len(lang_ids))
            meets_min_fit &= n_covered + pseudocount >= min_fit * (
                n_words * index.coverage[lang_ids] + pseudocount
            )
        return meets_min_fit

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        shape = len(words), len(self.languages)
        gains = self.features[WHOLE_WORD_ORDER].mean_gains(
            words, np.arange(len(words)), shape
        )
        for order in range(MAX_NGRAM_ORDER, 0, -1):
            oov_ids = np.flatnonzero(~gains.any(axis=1))
            if len(oov_ids):
                word_ids, ngrams = _extract_ngrams(words.take(oov_ids), order)
                gains += self.features[order].mean_gains(
                    ngrams, oov_ids[word_ids], shape
                )
        return gains


def train(labelled: DataFrame, max_features: int = MAX_FEATURES) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    All words and n-grams are counted. A feature is kept if its relative frequency within its
    ``(order, lang)`` group is at least the number of groups divided by ``max_features``. This caps
    the model at ``max_features`` entries regardless of corpus size.
    """
    texts = labelled.filter(F.col("lang").isNotNull()).select(
        "lang", _valid_text().alias("text")
    )
    with scratch_tables(labelled.sparkSession) as materialize_temp:
        word_counts = materialize_temp(
            _sum_counts(map_batches(texts, _count_words, _COUNTS_SCHEMA))
        )
        counts = word_counts.union(
            materialize_temp(
                _sum_counts(map_batches(word_counts, _count_ngrams, _COUNTS_SCHEMA))
            )
        )
        totals = materialize_temp(
            counts.groupBy("order", "lang").agg(F.sum("n").alias("total"))
        )
        min_freq = max(totals.count(), 1) / max_features
        freq = F.col("n") / F.col("total")
        # Treat an unknown feature as ten times rarer than the pruning threshold.
        gain = F.log(10 * freq / min_freq)
        # Exclude singletons, which would be unknown if their text were held out (Good-Turing).
        coverage = F.when(F.col("n") > 1, freq).otherwise(0.0)
        entries = (
            counts.join(totals, ["order", "lang"])
            .filter((freq >= min_freq) & (F.length("feature") <= MAX_WORD_LENGTH))
            .select(
                "order", "feature", "lang", gain.alias("gain"), coverage.alias("covers")
            )
        )
        return _build_model(entries.toArrow())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] per row, based only on its text.

    A text that is null or has no letters is ``und`` with score 0, as is every text if the model has
    no languages. Ties go to the language that sorts first.
    """
    prediction = _prediction(docs.sparkSession, model).alias("prediction")
    return docs.select("doc_id", prediction).select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Filter to the rows that contain a letter and meet both ``min_score`` and ``min_fit``.

    If the model has no languages, every row that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    score = _prediction(docs.sparkSession, model, min_fit)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _prediction(
    spark: SparkSession, model: LanguageModel, min_fit: float = 0.0
) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    return map_column(
        _valid_text(),
        lambda texts: model_bc.value.predict(texts, min_fit),
        "lang_pred STRING, score DOUBLE",
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(null_to_empty("text"))


def _extract_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize the texts into parallel arrays of source row indices and words."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    tokens = pc.split_pattern(normalised, " ")
    is_word = pc.not_equal(tokens.flatten(), "")
    return tokens.value_parent_indices().filter(
        is_word
    ).to_numpy(), tokens.flatten().filter(is_word)


def _extract_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word indices and n-grams, space-padding words if ``order > 1``."""
    padding = " " if order > 1 else ""
    padded = pc.binary_join_element_wise(padding, words, padding, "")
    data_buffer = padded.buffers()[2]
    n_bytes = pc.binary_length(padded).sum().as_py()
    char_starts = np.flatnonzero(
        np.frombuffer(data_buffer, np.uint8, n_bytes) & 0xC0 != 0x80
    )
    offsets = pa.py_buffer(np.append(char_starts, n_bytes).astype(np.int32))
    characters = pa.StringArray.from_buffers(len(char_starts), offsets, data_buffer)

    lengths = pc.utf8_length(padded).to_numpy()
    word_ids, ngram_starts = expand_ranges(
        np.cumsum(lengths) - lengths, np.maximum(lengths - order + 1, 0)
    )
    n_windows = max(len(characters) - order + 1, 0)
    shifted = [characters[shift : shift + n_windows] for shift in range(order)]
    return word_ids, pc.binary_join_element_wise(*shifted, "").take(ngram_starts)


def _count_words(batch: pa.RecordBatch) -> Columns:
    row_ids, words = _extract_words(batch["text"])
    return _preaggregate_counts(
        [(WHOLE_WORD_ORDER, row_ids, words)],
        batch["lang"],
        np.ones(len(batch), np.int64),
    )


def _count_ngrams(words: pa.RecordBatch) -> Columns:
    ngrams = (
        (order, *_extract_ngrams(words["feature"], order))
        for order in range(1, MAX_NGRAM_ORDER + 1)
    )
    return _preaggregate_counts(ngrams, words["lang"], words["n"].to_numpy())


def _preaggregate_counts(
    occurrences: Iterable[tuple[int, np.ndarray, pa.Array]],
    languages: pa.Array,
    weights: np.ndarray,
) -> Columns:
    """Sum row weights by order, language and feature before returning the batch to Spark."""
    counts_by_order = {
        order: pa.table(
            {
                "lang": languages.take(row_ids),
                "feature": features,
                "n": weights[row_ids],
            }
        )
        .group_by(["lang", "feature"], use_threads=False)
        .aggregate([("n", "sum")])
        for order, row_ids, features in occurrences
    }
    merged = pa.concat_tables(counts_by_order.values())
    return {
        "order": np.repeat(
            list(counts_by_order), list(map(len, counts_by_order.values()))
        ),
        "lang": merged["lang"].combine_chunks(),
        "feature": merged["feature"].combine_chunks(),
        "n": merged["n_sum"].combine_chunks(),
    }


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("order", "lang", "feature").agg(F.sum("n").alias("n"))


def _build_model(entries: pa.Table) -> LanguageModel:
    languages = pc.unique(entries["lang"]).sort()

    def build_index(order: int) -> _FeatureIndex:
        rows = entries.filter(pc.equal(entries["order"], order)).sort_by("feature")
        names, counts = pc.value_counts(rows["feature"]).flatten()
        offsets = np.append(0, np.cumsum(counts.to_numpy()))
        lang_ids = pc.index_in(rows["lang"], languages).to_numpy()
        coverage = np.bincount(lang_ids, rows["covers"].to_numpy(), len(languages))
        return _FeatureIndex(
            names, offsets, lang_ids, rows["gain"].to_numpy(), coverage
        )

    orders = range(MAX_NGRAM_ORDER + 1)
    return LanguageModel(tuple(languages.to_pylist()), tuple(map(build_index, orders)))
