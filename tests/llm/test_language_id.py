import math
import random
import re
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from footfall.llm import language_id, queries
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_stored_rows,
    with_edge_case_rows,
)
from tests.support import collect_rows

SYLLABLES = {
    "aa": ("ta", "ri", "mo", "na"),
    "bb": ("sch", "üm", "ker", "na"),
    "cc": ("жи", "ло"),
}
LABELLED_DOCS = [
    (doc_id, generate_text(doc_id, 80, SYLLABLES[lang]), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "aa"), (91, "", "dd"), (92, "qqq qqq", None)]
    return language_id.train(make_documents_df(spark, LABELLED_DOCS + invalid_rows))


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_predict(text):
    counts = defaultdict(Counter)
    for _, training_text, lang in LABELLED_DOCS:
        for word in training_text.split():
            for order in range(6):
                counts[order, lang].update(features(word, order))
    penalty = math.log(len(counts) / language_id.MAX_FEATURES / 10)

    def log_frequency(feature, table):
        return math.log(table[feature] / table.total()) if feature in table else penalty

    def score_word(word, lang):
        for order in (0, 5, 4, 3, 2, 1):
            tables = [counts[order, candidate_lang] for candidate_lang in SYLLABLES]
            known_features = [
                f for f in features(word, order) if any(f in table for table in tables)
            ]
            if known_features:
                return sum(
                    log_frequency(f, counts[order, lang]) for f in known_features
                ) / len(known_features)
        return penalty

    words = re.findall(r"[^\W\d_]+", text.lower())
    likelihoods = {
        lang: math.exp(
            sum(score_word(word, lang) for word in words) / math.sqrt(len(words))
        )
        for lang in SYLLABLES
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
        likelihoods.values()
    )


@pytest.mark.parametrize(
    "text",
    [
        "Tari, mona!",
        "na",
        "SCHÜMKERKERKERSCHÜM",
        "xüx",
        "o",
        "жилолололо ta",
        "qqq",
        "漢字",
    ],
)
def test_backoff_matches_reference_implementation(model, text):
    predictions = model.predict(pa.array(["", text]))
    lang, score = reference_predict(text)
    assert predictions["lang_pred"][1].as_py() == lang
    assert predictions["score"][1].as_py() == pytest.approx(score)


def test_returns_one_prediction_per_edge_case_row(spark, model):
    rows = with_edge_case_rows(
        [generate_text(50, 100_000, SYLLABLES["bb"]), "ta" * 200_000]
    )
    predictions = collect_rows(
        language_id.identify(make_documents_df(spark, rows), model)
    )
    assert Counter(row[0] for row in predictions) == Counter(row[0] for row in rows)
    assert predictions.count((0, "bb", 1.0)) == 2
    non_alpha_ids = {
        doc_id for doc_id, text in rows if not any(map(str.isalpha, text or ""))
    }
    assert {row for row in predictions if row[1] == "und"} == {
        (i, "und", 0) for i in non_alpha_ids
    }


def test_drops_documents_with_unidentified_language(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "tari mona", None), (2, "漢字"), (3, "123"), (4, None)]
    )
    assert (
        collect_rows(language_id.drop_unidentified(docs_df, model))
        == collect_rows(docs_df)[:1]
    )


@pytest.mark.parametrize("learned", [("aa",), ("aa", "bb"), ("aa", "bb", "cc")])
def test_drops_out_of_distribution_texts(spark, learned):
    trained_model = language_id.train(
        make_documents_df(spark, [row for row in LABELLED_DOCS if row[2] in learned])
    )
    valid_texts = [
        generate_text(50, length, SYLLABLES[lang])
        for lang in learned
        for length in (3, 2000)
    ]
    # The mixed-language, unknown-language and garbled texts are synthetic.
    valid_texts += [" ".join(valid_texts), f"{valid_texts[1]} 漢字 xqzv"]
    unknown_texts = [
        "漢字",
        "αυτό είναι ένα κείμενο",
        "the quiet river runs past the old mill and into the wide valley " * 10,
        "".join(random.Random(1).choices(string.ascii_lowercase + " " * 5, k=2000)),
    ]
    docs_df = make_documents_df(
        spark, [(i, text, None) for i, text in enumerate(valid_texts + unknown_texts)]
    )
    retained_ids = collect_rows(
        language_id.drop_unidentified(docs_df, trained_model).select("doc_id")
    )
    assert sorted(retained_ids) == [(i,) for i in range(len(valid_texts))]


def test_untrained_model_predicts_und_and_keeps_alphabetic_texts(spark):
    docs_df = make_documents_df(spark, [(1, "some words", None), (2, "123", None)])
    untrained_model = language_id.train(docs_df)
    assert collect_rows(language_id.identify(docs_df, untrained_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert (
        collect_rows(language_id.drop_unidentified(docs_df, untrained_model))
        == collect_rows(docs_df)[:1]
    )


def test_model_respects_max_features(spark):
    small_model = language_id.train(
        make_documents_df(spark, LABELLED_DOCS), max_features=400
    )
    assert 0 < sum(len(table.gains) for table in small_model.features) <= 400


def test_sample_holdout_accuracy_exceeds_threshold(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(queries.document_languages(spark, sample_dir))
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert len(predictions) == len(labels) and 0.2 < len(is_correct) / len(labels) < 0.3
    assert sum(is_correct) / len(is_correct) > 0.97
