"""Tests for frequent itemset mining on synthetic orders."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

from pricetrail.operators.bills import find_items_ordered_together
from tests.support.made_up_tables import make_dataframe, sale
from tests.support.sessions import new_session_with_conf


def test_itemset_counts_are_exact_and_task_count_scales_with_lines(spark, events):
    rng = random.Random(5)
    orders = [sorted(rng.sample("abcdefghi", rng.randint(1, 6))) for _ in range(60)]
    orders += [sorted([*"abcdef", f"c{table_no}"]) for table_no in range(5)]
    sales = [
        (item, table_no) for table_no, order in enumerate(orders) for item in order
    ]
    lines = [
        sale(line_id, datetime(2024, 1, 1), item, 2.0, table_no)
        for line_id, (item, table_no) in enumerate(sales)
    ]
    session = new_session_with_conf(
        spark, {"spark.pricetrail.shareRows": 12, "spark.pricetrail.taskRows": 100}
    )

    with events.labelled("item-sets"):
        actual = find_items_ordered_together(
            make_dataframe(session, "till_lines", lines).coalesce(1)
        ).collect()

    counts = Counter(
        itemset
        for order in orders
        for size in range(2, 8)
        for itemset in combinations(order, size)
    )
    expected = [
        (item, sorted({*itemset} - {item}), count)
        for itemset, count in counts.items()
        for item in itemset
    ]
    assert sorted(row[:3] for row in actual) == sorted(
        row for row in expected if row[2] >= 5
    )
    grouping_stages = [
        stage
        for stage in events.stages("item-sets")
        if stage["shuffle.read.recordsRead"] == len(lines)
    ]
    assert any(stage["tasks"] >= len(lines) / 12 for stage in grouping_stages)
