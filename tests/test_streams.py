"""Tests that streaming results match batch results regardless of input order, batching, restarts and crashes."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pricetrail.queries import streams
from pricetrail.sinks import stored_tables
from pricetrail.sources.tables import stream_table
from pricetrail.streaming.activity import DailyTopItemsStream, SittingStream
from pricetrail.streaming.feeds import DeliveryStream, LineUpdateStream
from pricetrail.streaming.prices import CurrentPriceStream, PriceHistoryStream
from tests.support.compare import assert_rows_equal, connect_duckdb
from tests.support.expectations import check_query
from tests.support.made_up_tables import (
    generate_edge_case_tables,
    make_dataframe,
    sale,
    write_rows,
)
from tests.support.sessions import run_cases_concurrently

SOURCE_TABLES = {
    "stream_price_history": "till_lines",
    "stream_current_prices": "till_lines",
    "stream_daily_price_range": "till_lines",
    "stream_floor_alerts": "till_lines",
    "stream_daily_top_items": "till_lines",
    "stream_table_sittings": "till_lines",
    "stream_line_updates": "till_updates",
    "stream_export_ingest": "export_files",
}


@pytest.fixture(scope="module")
def crashes():
    """Fail the second micro-batch once before and once after each write to a path containing 'crashing'."""
    original_write = stored_tables._StoredTable._write
    attempts = Counter()

    def failing_write(table, df, batch_id, kind):
        should_fail = "crashing" in table._path and batch_id == 1
        attempts[table._path] += should_fail
        if not should_fail or attempts[table._path] > 1:
            original_write(table, df, batch_id, kind)
        if should_fail:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored_tables._StoredTable, "_write", failing_write)
        yield


@pytest.fixture(scope="module")
def replays(request, cramped, crashes, tmp_path_factory):
    root = tmp_path_factory.mktemp("replays")

    def replay(name):
        tables = generate_edge_case_tables()
        folder = root / name
        source = SOURCE_TABLES[name]
        failure_count = 0
        rows = random.Random(1).sample(tables[source], len(tables[source]))
        write_rows(
            folder / "item_watchlist.parquet",
            "item_watchlist",
            tables["item_watchlist"],
        )
        midpoint = len(rows) // 2
        for batch_id, batch_rows in enumerate(
            [rows[:midpoint], rows[midpoint:-9], rows[-9:]]
        ):
            write_rows(
                folder / f"{source}.parquet" / f"{batch_id}.parquet", source, batch_rows
            )
            result = None
            while result is None:
                try:
                    result = getattr(streams, name)(
                        cramped, str(folder), str(folder / "crashing")
                    )
                except StreamingQueryException as error:
                    failure_count += 1
                    assert "power cut" in str(error) and failure_count < 10
        return result.toArrow(), failure_count

    yield from run_cases_concurrently(request, replay)


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_stream_matches_batch_with_out_of_order_input_and_crashes(
    name, replays, awkward_dir, request
):
    result, failure_count = replays[request.node.name].result()

    assert failure_count >= 2
    check_query(name, result, connect_duckdb(awkward_dir))


def make_period_rows(job_type, period_index):
    """Return the source table name and rows for one four-week period of a constant-rate, in-order feed."""
    timestamps = [
        datetime(2020, 1, 2) + timedelta(weeks=4 * period_index, hours=3 * i)
        for i in range(200)
    ]
    lines = [
        sale(200 * period_index + i, ts, f"{i % 5} Btl", float(i % 3))
        for i, ts in enumerate(timestamps)
    ]
    if job_type is LineUpdateStream:
        return "till_updates", [(line[0], line[0], "put", *line[1:]) for line in lines]
    if job_type is DeliveryStream:
        return "export_files", [
            (key, f"till{key}_{day}.csv", ts, "Item\nTea") for key, ts, day, *_ in lines
        ]
    return "till_lines", lines


@pytest.fixture(scope="module")
def steady_runs(request, spark, events, tmp_path_factory):
    root = tmp_path_factory.mktemp("steady")

    def run(job_type):
        job = job_type(spark, str(root / job_type.__name__))
        for batch_id in range(13):
            with events.labelled(f"{job_type.__name__}-{batch_id}"):
                job.store(
                    make_dataframe(spark, *make_period_rows(job_type, batch_id)),
                    batch_id,
                )

    yield from run_cases_concurrently(request, run)


@pytest.mark.parametrize(
    "job_type", [PriceHistoryStream, SittingStream, LineUpdateStream, DeliveryStream]
)
def test_rows_read_per_batch_stay_bounded(job_type, steady_runs, events, request):
    steady_runs[request.node.name].result()

    early_rows_read, late_rows_read = (
        events.rows_read(f"{job_type.__name__}-{batch_id}") for batch_id in (4, 12)
    )

    assert late_rows_read <= 1.1 * early_rows_read


def run_micro_batches(job, folder, *batches):
    """Write each batch of lines to a Parquet file and run the job with one file per micro-batch."""
    for lines in batches:
        write_rows(
            folder / "till_lines.parquet" / f"{lines[0][0]}.parquet",
            "till_lines",
            lines,
        )
    return job.catch_up(
        stream_table(job.spark, str(folder), "till_lines", files_per_batch=1)
    )


def test_late_lines_split_price_run_and_backdate_history_start(spark, tmp_path):
    job = PriceHistoryStream(spark, str(tmp_path / "out"))
    first_batch = [
        sale(1, "2024-01-05", "A Btl", 5.0),
        sale(2, "2024-01-09", "A Btl", 5.0),
        sale(3, None, "B Btl", 1.0),
    ]
    assert run_micro_batches(job, tmp_path, first_batch).count() == 2

    history = run_micro_batches(
        job,
        tmp_path,
        [sale(4, "2024-01-07", "A Btl", 6.0)],
        [sale(5, "2024-01-01", "Tea", 2.0)],
    )

    assert_rows_equal(
        history.selectExpr("item", "price", "string(valid_from)", "string(valid_to)"),
        [
            ("A Btl", 5.0, "2024-01-01", "2024-01-06"),
            ("A Btl", 6.0, "2024-01-07", "2024-01-08"),
            ("A Btl", 5.0, "2024-01-09", "2099-12-31"),
            ("B Btl", 1.0, "2024-01-01", "2099-12-31"),
        ],
    )


def test_late_line_merges_two_sittings(spark, tmp_path):
    job = SittingStream(spark, str(tmp_path / "out"))
    timestamps = ["2024-01-05 18:00:00", "2024-01-05 20:00:00", "2024-01-05 21:00:01"]
    assert (
        run_micro_batches(
            job,
            tmp_path,
            [sale(key, ts, "Tea", 2.0) for key, ts in enumerate(timestamps)],
        ).count()
        == 3
    )

    sittings = run_micro_batches(
        job, tmp_path, [sale(9, "2024-01-05 19:00:00", "Cake", 4.0)]
    )

    assert_rows_equal(
        sittings.select("started_at", "line_count", "top_price"),
        [(datetime(2024, 1, 5, 18), 3, 4.0), (datetime(2024, 1, 5, 21, 0, 1), 1, 2.0)],
    )


def test_item_enters_top_items_with_cumulative_count(spark, tmp_path):
    job = DailyTopItemsStream(spark, str(tmp_path / "out"), size=1)
    lines = [
        sale(key, "2024-01-05", item, 2.0)
        for key, item in enumerate(["Cake", "Cake", "Tea", "Tea", "Tea"])
    ]

    assert_rows_equal(
        run_micro_batches(job, tmp_path, lines[:3]).select("item", "line_count"),
        [("Cake", 2)],
    )
    assert_rows_equal(
        run_micro_batches(job, tmp_path, lines[3:]).select("item", "line_count"),
        [("Tea", 3)],
    )


def test_late_line_does_not_overwrite_newer_price_in_running_stream(spark, tmp_path):
    job = CurrentPriceStream(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "till_lines.parquet"
    write_rows(
        input_dir / "1.parquet", "till_lines", [sale(1, "2024-01-05", "Tea", 3.0)]
    )
    query = job.start(
        stream_table(spark, str(tmp_path), "till_lines"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_rows(
            tmp_path / "2.parquet", "till_lines", [sale(2, "2024-01-04", "Tea", 2.0)]
        )
        (tmp_path / "2.parquet").rename(input_dir / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    assert_rows_equal(job.result().select("price", "line_count"), [(3.0, 2)])
