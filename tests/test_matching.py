"""Check the edit distance join, connected components and interval join against brute-force results."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from pricetrail.distributed.components import find_connected_components
from pricetrail.distributed.edit_distance import find_similar_pairs
from pricetrail.distributed.intervals import (
    BLOCK_KEYS,
    explode_day_blocks,
    explode_interval_blocks,
)
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_rows_equal
from tests.support.made_up_tables import make_dataframe


def misspell(rng, text):
    pos = rng.randrange(len(text) + 1)
    return (
        text[:pos]
        + rng.choice(["", "a", "b", "\N{CJK UNIFIED IDEOGRAPH-20000}"])
        + text[pos + rng.randrange(2) :]
    )


@pytest.mark.parametrize(("max_edits", "crowd"), [(1, 1), (2, 2), (2, 1_000)])
def test_similar_pairs_match_brute_force_regardless_of_bucket_splits(
    spark, max_edits, crowd
):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab", k=length))
        for length in (1, 2, 3, 4, 5, 6, 7, 9, 12, 17, 30, 200)
    ]
    texts += [
        f"thesamelongopening{''.join(rng.choices('abcd', k=4))}andending"
        for _ in range(30)
    ]
    for _ in range(250):
        texts.append(misspell(rng, rng.choice(texts)))
    texts = sorted(set(texts))
    distances = (
        (left, right, edit_distance(left, right, max_edits))
        for left, right in combinations(texts, 2)
    )

    rows = [("", text) for text in texts] + [("other family", "c")]
    pairs = find_similar_pairs(
        make_dataframe(spark, "family string, text string", rows), max_edits, crowd
    )

    assert_rows_equal(pairs, [pair for pair in distances if pair[2] <= max_edits])


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain_nodes = random.Random(0).sample(range(300), 300)
    star_edges = [(1_050, node) for node in range(1_000, 1_100)]
    cycle_edges = [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_001, 2_000)]

    roots = find_connected_components(
        make_dataframe(
            spark, "a int, b int", [*pairwise(chain_nodes), *star_edges, *cycle_edges]
        ),
        "a",
        "b",
    )

    non_root_nodes = [*range(1, 300), *range(1_001, 1_100), 2_001, 2_002]
    assert_rows_equal(roots, [(node, node // 1_000 * 1_000) for node in non_root_nodes])


def test_day_shares_exactly_one_block_with_each_containing_interval(spark):
    days = [
        date.min,
        date.max,
        *(date(1970, 1, 1) + timedelta(offset) for offset in range(-18, 19)),
    ]
    intervals = [(first, last) for first in days for last in days]

    interval_blocks = explode_interval_blocks(
        make_dataframe(spark, "first date, last date", intervals),
        F.col("first"),
        F.col("last"),
    )
    day_blocks = explode_day_blocks(
        make_dataframe(spark, "day date", [(day,) for day in days]),
        F.col("day"),
        highest_level=22,
    )

    assert_rows_equal(
        interval_blocks.join(day_blocks, list(BLOCK_KEYS)).select(
            "first", "day", "last"
        ),
        [
            (first, day, last)
            for first, last in intervals
            for day in days
            if first <= day <= last
        ],
    )
