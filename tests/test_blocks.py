"""Tests that windows, runs and joins are unaffected by how groups are split, and that hot keys span multiple tasks."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pricetrail.distributed import ordered
from pricetrail.distributed.blocks import BLOCK_COL, WindowBlocks
from pricetrail.distributed.joins import LookupTable, lookup_join
from pricetrail.distributed.runs import collapse_runs
from pricetrail.distributed.sizing import (
    BROADCAST_BYTES_SETTING,
    TASK_ROWS_SETTING,
    fits_broadcast,
)
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.made_up_tables import make_dataframe
from tests.support.sessions import new_session_with_conf

SCHEMA = "key string, time int, id bigint, value double"


@pytest.fixture(scope="module")
def groups():
    """Return ordered rows per key, including a null key, null times, null values and runs much longer than a block."""
    rng, ids = random.Random(3), iter(range(10_000))
    groups = {}
    for key, n_runs in (("hot", 60), (None, 12), ("small", 2), ("single", 0)):
        values = [rng.choice((1.0, 2.0, 3.0, None)) for _ in range(n_runs)]
        values = [1.0] + [
            value for value in values for _ in range(rng.choice((1, 1, 1, 2, 3, 45)))
        ]
        times = [None] * (len(values) // 4) + sorted(
            rng.choices(range(4), k=len(values))
        )
        groups[key] = [
            (key, time, next(ids), value) for time, value in zip(times, values)
        ]
    return groups


@pytest.fixture(params=[1, 9, 100, 10_000], ids="{} rows per task".format)
def blocks(request, spark, groups):
    rows = sorted(
        (row for group in groups.values() for row in group), key=lambda row: row[2] % 7
    )
    session = new_session_with_conf(spark, {TASK_ROWS_SETTING: request.param})
    return WindowBlocks.plan(
        make_dataframe(session, SCHEMA, rows).withColumn("id_sum", F.col("id")),
        ["key"],
        ["time", "id"],
    )


def test_window_measures_match_reference(blocks, groups):
    expected = []
    for rows in groups.values():
        values = [row[3] for row in rows]
        filled = accumulate(values, lambda acc, value: value or acc)
        preceding_max = [
            None,
            *accumulate(values, lambda acc, value: max(acc, value or 0)),
        ]
        sums = list(accumulate(row[2] for row in rows))
        measures = zip(
            range(1, len(rows) + 1),
            [None, *values],
            [*values[1:], None],
            filled,
            preceding_max,
            sums,
        )
        expected += [
            (*row, *row_measures, sums[-1]) for row, row_measures in zip(rows, measures)
        ]

    annotated = ordered.with_window_measures(
        blocks,
        place=ordered.row_number(),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        known=ordered.forward_fill(F.col("value")),
        peak=ordered.preceding_max("value"),
        so_far=ordered.running_total("id"),
        total=ordered.group_total("id"),
    )

    assert_rows_equal(annotated.drop("id_sum"), expected)


@pytest.mark.parametrize(
    "totals", [{}, {"id_sum": F.sum}], ids=["first rows", "totals"]
)
def test_collapse_runs_matches_reference(blocks, groups, totals):
    expected = []
    for rows in groups.values():
        starts = [
            i
            for i, row in enumerate(rows)
            if i == 0 or row[3] is None or row[3] != rows[i - 1][3]
        ]
        for run_no, (start, stop) in enumerate(zip(starts, [*starts[1:], None]), 1):
            key, time, first_id, value = rows[start]
            id_sum = sum(row[2] for row in rows[start:stop]) if totals else first_id
            neighbours = (
                rows[start - 1][3] if start else None,
                stop and rows[stop][2],
                stop is None,
            )
            expected.append((key, time, first_id, value, id_sum, run_no, *neighbours))

    assert_rows_equal(
        collapse_runs(blocks, "value", ahead=["id"], totals=totals), expected
    )


def test_hot_key_with_tied_times_is_split_at_default_sizes(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000)
    df = spark.range(900_000).select("id", key.alias("key"), F.lit(5).alias("time"))

    blocks = WindowBlocks.plan(df, ["key"], ["time", "id"])

    assert (
        blocks.rows.groupBy("key", BLOCK_COL).count().agg(F.max("count")).first()[0]
        < 50_000
    )


def test_groups_that_fit_one_task_are_not_split(spark):
    df = spark.range(900_000).select("id", (F.col("id") % 100).alias("key"))

    assert WindowBlocks.plan(df, ["key"], ["id"]).is_cut is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(cramped, groups, how):
    facts = make_dataframe(
        cramped, SCHEMA, [row for group in groups.values() for row in group]
    )
    lookup = make_dataframe(
        cramped,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("small", 3), (None, 4), ("unsold", 5)],
    )

    assert_rows_equal(
        lookup_join(facts, lookup, ["key"], how),
        to_sorted_rows(facts.join(lookup, "key", how)),
    )


def test_salted_join_distributes_hot_key_across_tasks(spark):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = new_session_with_conf(
        spark,
        {TASK_ROWS_SETTING: 1_000, BROADCAST_BYTES_SETTING: 0, **shuffle_join_conf},
    )
    facts = session.range(30_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    )

    joined = lookup_join(facts, session.range(30_000).toDF("key"), ["key"])

    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    session = new_session_with_conf(spark, {BROADCAST_BYTES_SETTING: 1_000})

    assert fits_broadcast(make_dataframe(session, "name string", [("short",)] * 10))
    assert not fits_broadcast(make_dataframe(session, "name string", [("long" * 300,)]))


def test_rejects_join_types_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        LookupTable(spark.range(1), ["id"]).join(spark.range(1), "full")
