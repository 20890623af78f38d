"""Property tests of the small algorithms that run inside tasks."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import accumulate, groupby, pairwise, product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.models.step_fit import fit_step_prices, span_leaders
from pricetrail.operators.peeling import lasting_runs, peel_block
from tests.support import brute_force
from tests.support.compare import assert_rows_equal

hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

prices = st.sampled_from([1.0, 2.0, 3.0, 4.0])


@st.composite
def ordered_sales(draw):
    stretches = draw(
        st.lists(
            st.tuples(prices, st.integers(1, 4), st.sampled_from([0, 0, 1, 12])),
            min_size=12,
        )
    )
    sales = [
        (timedelta(hours=pause), price)
        for price, lines, pause in stretches
        for _ in range(lines)
    ]
    times = accumulate((pause for pause, _ in sales), initial=datetime(2024, 1, 1))
    return [(time, price) for time, (_, price) in zip(times, sales)]


def make_runs_table(sales):
    runs = [list(run) for _, run in groupby(sales, lambda sale: sale[1])]
    return pa.table(
        {
            "item": ["A"] * len(runs),
            "run_no": range(1, len(runs) + 1),
            "price": [run[0][1] for run in runs],
            "first_sold_at": [run[0][0] for run in runs],
            "last_sold_at": [run[-1][0] for run in runs],
            "line_count": [len(run) for run in runs],
            "is_last": [run is runs[-1] for run in runs],
        }
    )


def peel_slice(runs, start, stop, margin):
    marked = runs.append_column(
        "is_own", [[start <= at < stop for at in range(len(runs))]]
    )
    return peel_block(
        24,
        marked.append_column("block", [[0] * len(runs)])[
            max(start - margin, 0) : stop + margin
        ],
    )


@hypothesis_settings
@given(ordered_sales())
def test_peeling_equals_removing_lines_pass_by_pass(sales):
    assert_rows_equal(
        lasting_runs(24, make_runs_table(sales)).drop_columns("item"),
        brute_force.despike(sales),
    )


@hypothesis_settings
@given(ordered_sales(), st.integers(1, 5), st.integers(2, 9))
def test_a_block_is_right_about_every_pass_it_vouches_for(sales, size, margin):
    runs = make_runs_table(sales)
    truth = peel_slice(runs, 0, len(runs), 0)["removed_in"].to_pylist()

    for start in range(len(runs)):
        for run in peel_slice(runs, start, start + size, margin).to_pylist():
            unknown = run["sure_until"] + 1
            assert unknown > 1
            assert min(run["removed_in"], unknown) == min(
                truth[run["run_no"] - 1], unknown
            )


@hypothesis_settings
@given(
    st.lists(
        st.dictionaries(prices, st.integers(1, 8), min_size=1), min_size=1, max_size=5
    ),
    st.integers(1, 4),
)
def test_step_fit_equals_trying_every_curve(days, change_cost):
    def cost(curve):
        changes = sum(one != other for one, other in pairwise(curve))
        return (
            change_cost * changes
            - sum(day.get(price, 0) for day, price in zip(days, curve)),
            curve,
        )

    curves = product({price for day in days for price in day}, repeat=len(days))

    assert tuple(fit_step_prices(days, change_cost)) == min(curves, key=cost)


@hypothesis_settings
@given(
    st.lists(
        st.dictionaries(st.integers(1, 12), st.integers(1, 3), min_size=1),
        min_size=1,
        max_size=8,
    )
)
def test_the_leaders_of_spans_are_all_that_the_best_curve_needs(days):
    rows = [
        (period, price, lines)
        for period, day in enumerate(days)
        for price, lines in day.items()
    ]

    kept = span_leaders(pa.table(list(zip(*rows)), ["period", "price", "line_count"]))[
        "price"
    ].to_pylist()

    thinned = [
        {price: lines for price, lines in day.items() if price in kept} for day in days
    ]
    assert fit_step_prices(thinned, 2) == brute_force.fit_optimal_step_prices(days, 2)
