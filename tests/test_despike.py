"""Tests for despiking items with too many rows for one task."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pricetrail.distributed.sizing import TASK_ROWS_SETTING
from pricetrail.operators.despike import despike_runs
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.made_up_tables import make_dataframe, sale
from tests.support.sessions import new_session_with_conf


def test_blockwise_despiking_matches_brute_force(spark):
    prices = {
        "one run goes per pass": [1.0, 1.0, *map(float, range(2, 60))],
        "nested": [
            float(price)
            for price in [*range(9, 0, -1), *range(2, 10)]
            for _ in range(price)
        ],
        "never weak": [1.0, 2.0] * 30,
        "random": random.Random(2).choices([1.0, 1.0, 2.0, 3.0], k=600),
        "short": [1.0, 1.0, 2.0, 1.0],
    }
    sales = {
        item: [
            (datetime(2024, 1, 1) + timedelta(hours=i), price)
            for i, price in enumerate(item_prices)
        ]
        for item, item_prices in prices.items()
    }
    rows = [(sold_at, item, price) for item in sales for sold_at, price in sales[item]]
    lines = [sale(line_id, *row) for line_id, row in enumerate(rows)]

    despiked = despike_runs(
        make_dataframe(
            new_session_with_conf(spark, {TASK_ROWS_SETTING: 8}), "till_lines", lines
        )
    )

    assert_rows_equal(
        despiked,
        [(item, *run) for item in sales for run in brute_force.despike(sales[item])],
    )
