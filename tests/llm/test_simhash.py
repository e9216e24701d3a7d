import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from footfall.llm import queries, simhash
from footfall.llm.covering_code import assign_anchors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import make_df, collect_rows


def to_signed_int64(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and groups[
            a
        ] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def generate_random_walks(rng, n_walks, n_steps, max_flips):
    for _ in range(n_walks):
        bits = rng.getrandbits(64)
        for _ in range(n_steps):
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
            )
            yield bits


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c d", generate_text(1, 120_000)], ids=lambda _: ""
)
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint((text or "").encode()) == to_signed_int64(
        reference_fingerprint(text)
    )


@pytest.mark.parametrize("max_distance", [1, 3, 5])
def test_home_anchors_cover_all_pairs_within_max_distance(spark, max_distance):
    fingerprints = set(
        generate_random_walks(random.Random(max_distance), 30, 10, max_distance)
    )
    fingerprints_df = make_df(
        spark, [(to_signed_int64(bits),) for bits in fingerprints], "fingerprint BIGINT"
    )
    home_anchors = defaultdict(set)
    all_anchors = defaultdict(set)
    for bits, anchor, is_home in collect_rows(
        assign_anchors(fingerprints_df, max_distance)
    ):
        all_anchors[bits % 2**64].add(anchor)
        if is_home:
            home_anchors[bits % 2**64].add(anchor)
    for a, b in combinations(fingerprints, 2):
        if (a ^ b).bit_count() <= max_distance:
            assert home_anchors[a] & all_anchors[b] or home_anchors[b] & all_anchors[a]


def test_groups_match_brute_force_with_chains_and_skewed_anchors(spark):
    rng = random.Random(7)
    dense_cluster = [0xABCD << 40 | rng.getrandbits(20) for _ in range(400)]
    fingerprints = dict(
        enumerate(
            [
                *generate_random_walks(rng, 10, 30, 4),
                *dense_cluster,
                0,
                7,
                2**64 - 1,
                2**63,
            ]
        )
    )
    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()]
    grouped_df = simhash.group_fingerprints(
        make_df(spark, rows, "doc_id BIGINT, fingerprint BIGINT"), tile_side=16
    )
    assert {row[0]: row[2] for row in collect_rows(grouped_df)} == reference_components(
        fingerprints
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (4, text + " more"),
        (2, text),
        (2, text),
        (9, text.replace("ka", "KA")),
        (5, "other"),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (7, None), (8, ""), (None, "no id at all")]
    )
    actual = Counter(collect_rows(simhash.drop_near_duplicates(docs_df)))
    assert actual == Counter(
        {row for row in collect_rows(docs_df) if row[0] in (2, 5, 7, None)}
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    expected = [
        (i, f"{fingerprints[i]:016x}", group_id)
        for i, group_id in reference_components(fingerprints).items()
    ]
    assert sorted(collect_rows(queries.simhash_groups(spark, sample_dir))) == sorted(
        expected
    )
