"""Tests for byte- and word-level substring deduplication and their shared partitioning."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries, repeats, substring_dedup, suffix_dedup
from footfall.llm.difference_cover import suffix_array
from footfall.llm.minimizers import minimizer_runs
from footfall.llm.suffix_automaton import RepeatAutomaton
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    flag_repeats_brute_force,
    run_sql,
    sha256,
    flags_to_spans,
    read_stored_rows,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import assert_df_equal, collect_rows

SHORT_BYTES = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60).map(bytes)


def make_repeated_text_rows():
    """Build rows with exact and near duplicates, periodic and long texts, and a shared passage."""
    shared = generate_text("shared", 90)
    repeated = generate_text("twice", 70)
    original = generate_text("original", 600)
    texts = [
        generate_text("repeated row", 80),
        original,
        original.replace(" ka ", " KA\n"),
        original.replace(" ", " \t", 200),
        f"{repeated} between {repeated}",
        "na " * 36,
        "lo " * 35,
        "x" * 401,
        "y" * 400,
        "ab " * 40_000,
        generate_text("long", 25_000) + " " + original[1000:1700],
        *(
            f"{generate_text(n, n % 40)} {shared} {generate_text(-n, 20)}"
            for n in range(120)
        ),
    ]
    return with_edge_case_rows(texts)


@settings(max_examples=300, deadline=None)
@given(SHORT_BYTES | st.binary(max_size=200))
def test_suffix_array_is_sorted(text):
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


@settings(max_examples=200, deadline=None)
@given(st.lists(SHORT_BYTES, max_size=3), SHORT_BYTES)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, text):
    counts = Counter(
        p[i:j] for p in passages for j in range(len(p) + 1) for i in range(j)
    )
    expected = [
        max(
            (end - start for start in range(end) if counts[text[start:end]] > 1),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        list(RepeatAutomaton(passages, [1] * len(passages)).matching_statistics(text))
        == expected
    )


@pytest.mark.parametrize(
    "matcher", [suffix_dedup.repeated_spans, substring_dedup.repeated_spans]
)
@settings(max_examples=200, deadline=None)
@given(
    st.lists(SHORT_BYTES, min_size=1, max_size=4), st.integers(1, 2), st.integers(1, 12)
)
def test_repeated_spans_match_brute_force(
    matcher, passages, first_passage_count, window
):
    expected = flag_repeats_brute_force(
        passages + passages[: first_passage_count - 1], window
    )
    actual = matcher(
        passages, [first_passage_count] + [1] * (len(passages) - 1), window
    )
    for spans, flags in zip(actual, expected):
        assert [
            any(start <= i < end for start, end in spans) for i in range(len(flags))
        ] == flags


def test_equal_windows_have_equal_minimizers_across_blocks():
    noise = random.Random(1).randbytes(70_000)
    text = noise + noise[64_000:67_000] + bytes(500)
    runs = minimizer_runs(np.frombuffer(text, np.uint8), window=50, gram=20)
    minimizers = np.repeat(runs[:, 0], runs[:, 2] - runs[:, 1])
    assert len(minimizers) == len(text) - 49 and len(runs) < len(text) / 12
    seen = {}
    assert all(
        seen.setdefault(text[i : i + 50], minimizer) == minimizer
        for i, minimizer in enumerate(minimizers)
    )


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the largest group size at each partitioning depth."""
    sizes = []
    original_map_groups = repeats.map_groups

    def map_groups_spy(passages_df, *args):
        totals = passages_df.groupBy("group").sum("length").collect()
        sizes.append(max((total for _, total in totals), default=0))
        return original_map_groups(passages_df, *args)

    monkeypatch.setattr(repeats, "map_groups", map_groups_spy)
    return sizes


def test_repeated_bytes_match_brute_force_within_group_size_limit(spark, group_sizes):
    rows = make_repeated_text_rows()
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            doc_id,
            tuple(flags_to_spans(flags)),
            bytes(b for b, is_repeat in zip(text, flags) if not is_repeat),
        )
        for (doc_id, _), text, flags in zip(
            rows, texts, flag_repeats_brute_force(texts, 400)
        )
    ]
    actual = suffix_dedup.find_repeats(
        make_documents_df(spark, rows), max_group_bytes=3000
    ).collect()
    assert Counter(
        (doc_id, tuple(spans), bytes(deduped)) for doc_id, spans, deduped in actual
    ) == Counter(expected)
    assert len(group_sizes) == 3 and max(group_sizes) <= 3000


def test_distributed_suffix_array_matches_brute_force(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("ab\x00", [9, 9, 1], k=size)) for size in range(8, 60)
    ]
    rows = with_edge_case_rows([*random_texts, "x" * 11, "y" * 10, "abc" * 40])
    flags = flag_repeats_brute_force([(text or "").encode() for _, text in rows], 10)
    expected = [
        (doc_id, tuple(flags_to_spans(doc_flags)))
        for (doc_id, _), doc_flags in zip(rows, flags)
    ]
    actual = suffix_dedup.find_repeats(
        make_documents_df(spark, rows), 10, partitioned=False
    ).collect()
    assert Counter((doc_id, tuple(spans)) for doc_id, spans, _ in actual) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "max_broadcast_words", [0, substring_dedup.MAX_BROADCAST_WORDS]
)
def test_repeated_words_match_brute_force_with_and_without_broadcast(
    spark, max_broadcast_words
):
    rows = make_repeated_text_rows()
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    expected = [
        (
            doc_id,
            tuple(flags_to_spans(flags)),
            *(word for word, is_repeat in zip(words, flags) if not is_repeat),
        )
        for (doc_id, _), words, flags in zip(
            rows, texts, flag_repeats_brute_force(texts, 35)
        )
    ]
    result_df = substring_dedup.find_repeats(
        make_documents_df(spark, rows), 35, 3000, max_broadcast_words
    )
    actual = [
        (doc_id, tuple(spans), *(deduped or "").encode().split())
        for doc_id, spans, deduped in result_df.collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_byte_dedup_preserves_utf8_boundaries_and_other_columns(spark):
    rows = [(1, "aé-repeat-é1"), (2, "b©-repeat-è2"), (3, None), (4, "\ufffd")]
    cleaned_df = suffix_dedup.remove_repeats(
        make_documents_df(spark, rows), min_bytes=8
    )
    assert_df_equal(
        cleaned_df, make_documents_df(spark, [(1, "a1"), (2, "b2"), *rows[2:]])
    )


def test_word_dedup_preserves_whitespace_and_drops_emptied_rows(spark):
    rows = [(1, " One\tx y z\ntwo\n\nthree "), (2, "x  y\nz"), (3, None), (4, "x y")]
    cleaned_df = substring_dedup.remove_repeats(
        make_documents_df(spark, rows), min_words=3
    )
    assert_df_equal(
        cleaned_df, make_documents_df(spark, [(1, " One\ttwo\n\nthree "), *rows[2:]])
    )


def test_sample_repeated_bytes_match_brute_force(spark, sample_dir, tmp_path):
    texts = sorted(text for text, in read_stored_rows(sample_dir, "documents", "text"))[
        :150
    ]
    encoded = [text.encode() for text in texts]
    expected = [
        (len(text), sum(flags), len(flags_to_spans(flags)))
        + (
            sha256(
                bytes(byte for byte, is_repeat in zip(text, flags) if not is_repeat)
            ),
        )
        for text, flags in zip(encoded, flag_repeats_brute_force(encoded, 400))
    ]
    actual = sorted(
        collect_rows(queries.repeated_bytes(spark, write_corpus(tmp_path, texts)))
    )
    assert [row[1:] for row in actual] == expected and any(row[2] for row in actual)


def test_sample_repeated_words_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries.REPEATED_WORDS_SQL, sample_dir)
    assert_df_equal(queries.repeated_words(spark, sample_dir), expected)
