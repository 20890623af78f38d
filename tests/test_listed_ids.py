"""Tests for filtering a large synthetic table by a small set of reviewed line IDs."""

from __future__ import annotations

from pricetrail.distributed.joins import filter_by_ids
from pricetrail.distributed.sizing import BROADCAST_BYTES_SETTING
from pricetrail.models.off_menu import score_off_menu_lines
from tests.support.sessions import new_session_with_conf


def test_filter_by_ids_handles_duplicates_nulls_and_narrower_types(spark):
    ids = spark.createDataFrame([(-7,), (3,), (3,), (None,), (900,)], "id int")

    assert sorted(
        row.id for row in filter_by_ids(spark.range(-500, 500), ids, "id").collect()
    ) == [-7, 3]


def test_lines_are_shuffled_once_for_training_and_scoring(spark, events):
    session = new_session_with_conf(
        spark, {BROADCAST_BYTES_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    lines = session.range(20_000).selectExpr(
        "id AS line_id",
        "timestamp_ntz'2024-01-01' AS sold_at",
        "date'2024-01-01' AS day_date",
        "string(id % 7) AS item",
        "2d + id % 2 AS price",
        "1 AS table_no",
        "'Cash' AS payment",
    )
    reviews = session.range(100).selectExpr(
        "id AS review_id", "id AS line_id", "int(id % 2) AS off_menu"
    )

    with events.labelled("off-menu-shuffles"):
        assert len(score_off_menu_lines(lines, reviews).rows.toArrow()) == 20_000

    assert (
        sum(
            stage["shuffle.write.recordsWritten"]
            for stage in events.stages("off-menu-shuffles")
        )
        < 25_000
    )
