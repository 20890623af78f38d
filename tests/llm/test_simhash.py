"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pricetrail.llm.clusters import find_component_roots
from pricetrail.llm.golay import generate_fuzzy_keys
from pricetrail.llm.queries import simhash_groups
from pricetrail.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    ascii_lower,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    words_of,
)
from tests.support.compare import assert_rows_equal
from tests.support.sessions import new_session_with_conf

NEAR_DUPLICATE_ROWS = [
    (i, f"{generate_text(1, 400)} {generate_text(i, i % 7)}") for i in range(40)
]
ROWS = [
    *NEAR_DUPLICATE_ROWS,
    *((100 + seed, generate_text(100 + seed, 50)) for seed in range(30)),
    *EDGE_CASE_ROWS,
]


def fingerprint(text):
    words = words_of(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups_of(fingerprints):
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 3 and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_groups(rows):
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = groups_of(fingerprints)
    canonical_ids = {}
    for doc_id, value in sorted(
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ):
        canonical_ids.setdefault(groups[value], doc_id)
    return [
        (row[0], value, canonical_ids.get(groups[value]))
        for row, value in zip(rows, fingerprints)
    ]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_three_share_a_golay_key(seed):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ]
    original = np.random.default_rng(seed).integers(
        0, 2**64, len(flip_masks), np.uint64
    )
    flipped = original ^ np.array(flip_masks, np.uint64)
    matched = np.zeros(len(flip_masks), bool)

    for probes, indexed in ((original, flipped), (flipped, original)):
        for (_, rows, probe_keys), (_, _, index_keys) in zip(
            generate_fuzzy_keys(probes, False), generate_fuzzy_keys(indexed, True)
        ):
            matched[rows[probe_keys == index_keys[rows]]] = True

    assert matched.all()


def test_key_collisions_are_rare_for_unrelated_fingerprints():
    probes, indexed = np.random.default_rng(0).integers(
        0, 2**64, (2, 20_000), np.uint64
    )

    layouts = zip(
        generate_fuzzy_keys(probes, False), generate_fuzzy_keys(indexed, True)
    )

    assert (
        sum(
            np.isin(probe_keys, index_keys).sum()
            for (_, _, probe_keys), (_, _, index_keys) in layouts
        )
        < 20
    )


def test_clusters_long_chains_and_dense_groups_across_tiles(scattered):
    rng = random.Random(0)
    chain = [rng.getrandbits(64)]
    centre = rng.getrandbits(64)
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    beyond_max_distance = chain[0] ^ 0b1111
    fingerprints = {
        *chain,
        beyond_max_distance,
        *(centre ^ rng.getrandbits(14) << 15 for _ in range(150)),
    }
    fingerprints_df = scattered.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )

    roots = {
        signed(value): min(map(signed, group))
        for value, group in groups_of(fingerprints).items()
    }

    assert_rows_equal(
        cluster_fingerprints(fingerprints_df, tile_size=32),
        [edge for edge in roots.items() if edge[0] != edge[1]],
    )


def test_connected_components_merge_edges_across_buffer_flushes(spark, monkeypatch):
    monkeypatch.setattr("pricetrail.llm.clusters._LINKS_IN_MEMORY", 1)
    session = new_session_with_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}
    )
    edges_df = session.createDataFrame(
        [(9, [1]), (9, [2]), (9, [3]), (5, [])], "node long, neighbours array<long>"
    )

    assert_rows_equal(find_component_roots(edges_df), [(2, 1), (3, 1), (9, 1)])


def test_groups_match_brute_force_with_edge_case_rows(spark):
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, ROWS))
    )

    assert_rows_equal(
        groups_df,
        [
            (doc_id, signed(value), canonical_id)
            for doc_id, value, canonical_id in expected_groups(ROWS)
        ],
    )


def test_deduplication_keeps_one_row_per_group(scattered):
    expected = expected_groups(ROWS)
    groups = groups_of(value for _, value, _ in expected)

    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(scattered, ROWS))
    ).toArrow()

    actual = [
        (row["doc_id"], groups[fingerprint(row["text"])])
        for row in deduplicated.to_pylist()
    ]
    assert len(actual) == len(set(groups.values())) and keeps_clashing_columns(
        deduplicated
    )
    assert set(actual) == {
        (canonical_id, groups[value]) for _, value, canonical_id in expected
    }


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        cluster_fingerprints(spark.range(1).toDF("fingerprint"), max_distance=4)


def test_simhash_groups_match_brute_force_on_sample_corpus(spark, sample_dir):
    expected = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected_groups(read_sample_rows(sample_dir))
    ]

    assert_rows_equal(simhash_groups(spark, sample_dir), expected)
