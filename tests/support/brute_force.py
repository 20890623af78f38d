"""Brute-force reference implementations of the queries that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations, groupby, product

import numpy as np
from duckdb import DuckDBPyConnection

COMPLETE_LINE_FILTER = "item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)"
MENU_LINE_FILTER = f"{COMPLETE_LINE_FILTER} AND price > 0 AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE"

_PRICE_EXPR = "if(isnan(price), NULL, price)"
_NULL_MARKERS = {None, "", "NA", "N/A", "NaN", "null"}
_TIME, _DAY = "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"


def parse_export_file(text: str | None) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into a header and a list of records."""
    lines = [
        next(csv.reader([line]))
        for line in re.split("\r?\n", (text or "").removeprefix("\N{BOM}"))
        if line
    ]
    return (lines[0], lines[1:]) if lines else ([], [])


def _get_field(header: list[str], record: list[str], name: str) -> str | None:
    value = dict(zip(header, record)).get(name)
    return None if value in _NULL_MARKERS else value


def _parse_timestamp(text: str | None, layout: str) -> datetime | None:
    try:
        value = datetime.strptime(text or "", layout)
    except ValueError:
        return None
    return value if value.strftime(layout) == text else None


def _parse_number(text: str | None, pattern: str) -> float | None:
    return float(text) if text and re.fullmatch(pattern, text, re.ASCII) else None


def read_export_files(db: DuckDBPyConnection) -> Iterator[tuple]:
    for file_id, text in db.sql(
        "SELECT file_id, csv_text FROM export_files"
    ).fetchall():
        header, records = parse_export_file(text)
        for record_no, record in enumerate(records, 1):
            columns = ("Date", "Day_Date", "Item", "Price", "Table", "Payment")
            sold_at, day, item, price, table_no, payment = (
                _get_field(header, record, name) for name in columns
            )
            day = _parse_timestamp(day, _DAY)
            table_no = _parse_number(table_no, r"\d{1,9}(\.0)?")
            price = _parse_number(price, r"-?\d+(\.\d+)?")
            table_no = None if table_no is None else int(table_no)
            yield file_id, record_no, _parse_timestamp(
                sold_at, _TIME
            ), day and day.date(), item, price, table_no, payment


def validate_export_files(db: DuckDBPyConnection) -> Iterator[tuple]:
    for file_id, text in db.sql(
        "SELECT file_id, csv_text FROM export_files"
    ).fetchall():
        header, records = parse_export_file(text)
        n_invalid_dates, n_invalid_timestamps = (
            sum(
                1
                for record in records
                if (value := _get_field(header, record, name))
                and not _parse_timestamp(value, fmt)
            )
            for name, fmt in (("Day_Date", _DAY), ("Date", _TIME))
        )
        status_conditions = {
            "empty": not header,
            "missing_column": not {"Date", "Day_Date", "Item", "Price"} <= set(header),
            "surplus_fields": any(len(record) > len(header) for record in records),
            "bad_day": n_invalid_dates > 0,
            "ok": True,
        }
        yield file_id, next(
            status for status, applies in status_conditions.items() if applies
        ), len(records), n_invalid_dates, n_invalid_timestamps


def infer_export_columns(db: DuckDBPyConnection) -> Iterator[tuple]:
    type_patterns = {
        "empty": r"(?!)",
        "integer": r"-?\d+",
        "double": r"-?\d+(\.\d+)?",
        "string": r"(?s).*",
    }
    received_times = defaultdict(list)
    for received_at, text in db.sql(
        "SELECT received_at, csv_text FROM export_files"
    ).fetchall():
        header, records = parse_export_file(text)
        for name in header:
            values = [
                value
                for record in records
                if (value := _get_field(header, record, name))
            ]
            matching_types = (
                dtype
                for dtype, pattern in type_patterns.items()
                if all(re.fullmatch(pattern, v, re.ASCII) for v in values)
            )
            received_times[name, next(matching_types)].append(received_at)
    return (
        (*column, len(times), min(times), max(times))
        for column, times in received_times.items()
    )


def stream_export_ingest(db: DuckDBPyConnection) -> Iterator[tuple]:
    deliveries = db.sql(
        "SELECT file_name, file_id, csv_text FROM export_files ORDER BY received_at, file_id"
    )
    for file_name, file_id, text in {
        delivery[0]: delivery for delivery in deliveries.fetchall()
    }.values():
        header, records = parse_export_file(text)
        for record_no, record in enumerate(records, 1):
            yield file_name, record_no, file_id, *(
                _get_field(header, record, name) for name in ("Date", "Item", "Price")
            )


def edit_distance(text: str, other: str, limit: int) -> int:
    """Return the Levenshtein distance, or `limit` + 1 if it exceeds `limit`."""
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(text, other)) if a != b),
        min(len(text), len(other)),
    )
    text, other = text[prefix_length:], other[prefix_length:]
    if not text or not other or limit == 0:
        return min(len(text) + len(other), limit + 1)
    suffix_pairs = ((text[1:], other), (text, other[1:]), (text[1:], other[1:]))
    return 1 + min(edit_distance(a, b, limit - 1) for a, b in suffix_pairs)


def _count_lines_by_item(db: DuckDBPyConnection) -> dict[str, int]:
    return dict(
        db.sql(
            "SELECT item, count(*) FROM till_lines WHERE item IS NOT NULL GROUP BY item"
        ).fetchall()
    )


def name_variant_pairs(db: DuckDBPyConnection, limit: int = 2) -> Iterator[tuple]:
    counts = _count_lines_by_item(db)
    normalised = {
        item: "".join(c for c in item.lower() if unicodedata.category(c)[0] in "LN")
        for item in counts
    }
    digits = {item: re.sub("[^0-9]", "", name) for item, name in normalised.items()}
    for left, right in combinations(
        sorted(item for item in counts if normalised[item]), 2
    ):
        if (
            digits[left] == digits[right]
            and abs(len(normalised[left]) - len(normalised[right])) <= limit
        ):
            distance = edit_distance(normalised[left], normalised[right], limit)
            if distance <= limit:
                yield left, right, distance, counts[left], counts[right]


def name_variant_clusters(db: DuckDBPyConnection) -> Iterator[tuple]:
    counts = _count_lines_by_item(db)
    clusters = {item: {item} for item in counts}
    for left, right, *_ in name_variant_pairs(db, 1):
        merged = clusters[left] | clusters[right]
        clusters.update(dict.fromkeys(merged, merged))
    for item, cluster in clusters.items():
        yield item, min(cluster, key=lambda name: (-counts[name], name)), len(
            cluster
        ), sum(map(counts.get, cluster))


def item_renames(db: DuckDBPyConnection) -> Iterator[tuple]:
    ranges_query = db.sql(
        "SELECT item, min(sold_at), max(sold_at) FROM till_lines WHERE sold_at IS NOT NULL GROUP BY item"
    )
    sale_ranges = {item: (first, last) for item, first, last in ranges_query.fetchall()}
    candidates = sorted(
        (sale_ranges[new][0] - sale_ranges[old][1], old, new, distance)
        for left, right, distance, *_ in name_variant_pairs(db)
        for old, new in ((left, right), (right, left))
        if {old, new} <= sale_ranges.keys()
        and timedelta()
        < sale_ranges[new][0] - sale_ranges[old][1]
        <= timedelta(hours=720)
    )
    for candidate in candidates:
        _, old, new, distance = candidate
        if all(
            candidate
            == next(other for other in candidates if other[side] == candidate[side])
            for side in (1, 2)
        ):
            yield new, old, distance, sale_ranges[new][0].date(), (
                sale_ranges[new][0].date() - sale_ranges[old][1].date()
            ).days


def renamed_item_history(db: DuckDBPyConnection) -> Iterator[tuple]:
    renames = {old: new for new, old, *_ in item_renames(db)}
    versions_by_item = defaultdict(list)
    [(start_date,)] = db.sql("SELECT min(sold_at)::DATE FROM till_lines").fetchall()
    sales_sql = f"SELECT item, {_PRICE_EXPR}, sold_at::DATE FROM till_lines WHERE item IS NOT NULL"
    for item, price, day in db.sql(
        f"{sales_sql} ORDER BY sold_at NULLS LAST, line_id"
    ).fetchall():
        latest_name = item
        while latest_name in renames:
            latest_name = renames[latest_name]
        if (
            not versions_by_item[latest_name]
            or price is None
            or price != versions_by_item[latest_name][-1][1]
        ):
            versions_by_item[latest_name].append((item, price, day))
    for latest_name, versions in versions_by_item.items():
        for version_no, ((item, price, day), (*_, next_valid_from)) in enumerate(
            zip(versions, [*versions[1:], [None]]), 1
        ):
            valid_to = (
                next_valid_from - timedelta(1)
                if next_valid_from
                else date(2099, 12, 31)
            )
            yield latest_name, version_no, item, price, (
                start_date if version_no == 1 else day
            ), valid_to


def double_exported_bills(db: DuckDBPyConnection) -> Iterator[tuple]:
    columns = f"line_id, table_no, sold_at, payment, item, day_date, {_PRICE_EXPR}"
    lines = db.sql(
        f"SELECT {columns} FROM till_lines WHERE sold_at NOTNULL ORDER BY table_no, line_id"
    ).fetchall()
    first_occurrences = {}
    for run_lines in (list(run) for _, run in groupby(lines, lambda line: line[1:4])):
        contents, n_lines = tuple(line[1:] for line in run_lines), len(run_lines)
        period = next(
            n
            for n in range(1, n_lines + 1)
            if contents[:n] * (n_lines // n) == contents
        )
        period = n_lines if period == 1 else period
        for start in range(0, n_lines, period):
            bill_lines = run_lines[start : start + period]
            for line, original_line in zip(
                bill_lines, first_occurrences.setdefault(contents[:period], bill_lines)
            ):
                if line is not original_line:
                    yield *line[:3], line[4], original_line[0]


def items_ordered_together(db: DuckDBPyConnection) -> Iterator[tuple]:
    sales = db.sql(
        "SELECT item, table_no, sold_at FROM till_lines WHERE item NOTNULL AND table_no NOTNULL"
    ).fetchall()
    orders_by_item = defaultdict(set)
    for item, *order_key in sales:
        if order_key[1]:
            orders_by_item[item].add(tuple(order_key))
    n_orders = len(set().union(*orders_by_item.values()))
    support_counts = {}
    candidates = [((item,), orders) for item, orders in orders_by_item.items()]
    while candidates:
        itemset, orders = candidates.pop()
        if len(orders) >= 5:
            support_counts[itemset] = len(orders)
            candidates += [
                ((*itemset, item), orders & item_orders)
                for item, item_orders in orders_by_item.items()
                if item > itemset[-1]
            ]
    for itemset, count in support_counts.items():
        for consequent in itemset if len(itemset) > 1 else ():
            antecedent = [other for other in itemset if other != consequent]
            confidence = count / support_counts[tuple(antecedent)]
            yield consequent, antecedent, count, confidence, confidence / (
                len(orders_by_item[consequent]) / n_orders
            )


def missing_deliveries(db: DuckDBPyConnection) -> Iterator[tuple]:
    status_by_file = {
        file_id: status for file_id, status, *_ in validate_export_files(db)
    }
    deliveries = defaultdict(list)
    for file_id, file_name in db.sql(
        "SELECT file_id, file_name FROM export_files"
    ).fetchall():
        if (match := re.fullmatch(r"till([0-9]+)_(.*)\.csv", file_name)) and (
            day := _parse_timestamp(match[2], _DAY)
        ):
            deliveries[match[1], day.date()].append(status_by_file[file_id])
    days = {
        day
        for (day,) in db.sql(
            "SELECT DISTINCT day_date FROM till_lines WHERE day_date NOTNULL"
        ).fetchall()
    }
    for till, day in product(
        {till for till, _ in deliveries}, days | {day for _, day in deliveries}
    ):
        statuses = deliveries.get((till, day), [])
        if "ok" not in statuses and any(
            delivery_till == till and delivery_day <= day
            for delivery_till, delivery_day in deliveries
        ):
            yield till, day, len(statuses)


def standard_price(text: str) -> str | None:
    """Normalise a numeric string to its shortest fixed-point form, or return None if it is invalid."""
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?", text, re.ASCII):
        return None
    integer_part, _, fractional_part = f"{Decimal(text) or Decimal():f}".partition(".")
    return f"{integer_part}.{fractional_part.rstrip('0') or 0}"


def standardise_master_export(db: DuckDBPyConnection) -> Iterator[tuple]:
    def make_datetime_normaliser(*formats: str):
        return lambda text: next(
            (
                f"{parsed:{formats[0]}}"
                for fmt in formats
                if (parsed := _parse_timestamp(text, fmt))
            ),
            None,
        )

    normalisers = {
        "sold_at": make_datetime_normaliser(
            _TIME, "%Y-%m-%dT%H:%M:%S", "%d/%m/%Y %H:%M", "%H:%M:%S %Y-%m-%d"
        ),
        "day_date": make_datetime_normaliser(_DAY, "%d/%m/%Y"),
        "price": standard_price,
    }
    null_pattern = (
        r"NA|N/A|n/a|#N/A|#N/A N/A|#NA|<NA>|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)"
    )
    for line_no, column, text in db.sql(
        "UNPIVOT till_export ON COLUMNS(* EXCLUDE line_no)"
    ).fetchall():
        normalised = normalisers.get(column, str)(text)
        if re.fullmatch(null_pattern, text):
            yield line_no, column, text, None, "missing"
        elif text and normalised != text:
            yield line_no, column, text, normalised or text, (
                "converted" if normalised else "unreadable"
            )


def _get_bottle_sales_by_item(
    db: DuckDBPyConnection,
) -> Iterator[tuple[str, list[tuple[datetime, float]]]]:
    sales = db.sql(
        f"SELECT item, sold_at, price FROM till_lines WHERE {COMPLETE_LINE_FILTER} AND contains(item, 'Btl') ORDER BY 1, 2, line_id"
    )
    return (
        (item, [row[1:] for row in rows])
        for item, rows in groupby(sales.fetchall(), lambda row: row[0])
    )


def despike(sales: Sequence[tuple[datetime, float]]) -> list[tuple]:
    """Remove price spikes from one item's ordered sales and return (run_no, price, start, end, n_lines) per run."""
    while True:
        runs = [list(run) for _, run in groupby(sales, lambda sale: sale[1])]
        spike_indices = {
            i
            for i in range(1, len(runs) - 1)
            if runs[i][-1][0] - runs[i][0][0] < timedelta(hours=24)
            and len(runs[i - 1]) > len(runs[i]) <= len(runs[i + 1])
        }
        if not spike_indices:
            return [
                (run_no, run[0][1], run[0][0], run[-1][0], len(run))
                for run_no, run in enumerate(runs, 1)
            ]
        sales = [
            sale for i, run in enumerate(runs) if i not in spike_indices for sale in run
        ]


def despiked_price_history(db: DuckDBPyConnection) -> Iterator[tuple]:
    return (
        (item, *run)
        for item, sales in _get_bottle_sales_by_item(db)
        for run in despike(sales)
    )


def fit_optimal_step_prices(
    days: Sequence[Mapping[float, int]], change_cost: int = 3
) -> list[float]:
    """Fit piecewise-constant prices by dynamic programming over all (day, price) pairs."""
    prices = np.array(sorted({price for day in days for price in day}))
    costs = np.array(
        [[-day.get(price, 0) for price in prices.tolist()] for day in days]
    )
    for i in reversed(range(len(days) - 1)):
        costs[i] += np.minimum(costs[i + 1], costs[i + 1].min() + change_cost)
    fitted_prices = [prices[costs[0].argmin()]]
    for remaining_costs in costs[1:]:
        fitted_prices.append(
            prices[
                (remaining_costs + change_cost * (prices != fitted_prices[-1])).argmin()
            ]
        )
    return [float(price) for price in fitted_prices]


def best_fit_list_prices(db: DuckDBPyConnection) -> Iterator[tuple]:
    for item, sales in _get_bottle_sales_by_item(db):
        daily_counts = {
            day: Counter(price for _, price in day_sales)
            for day, day_sales in groupby(sales, lambda sale: sale[0].date())
        }
        for (day, counts), price in zip(
            daily_counts.items(), fit_optimal_step_prices(list(daily_counts.values()))
        ):
            yield item, day, price, counts.total() - counts[price]


def fitted_monthly_prices(db: DuckDBPyConnection) -> Iterator[tuple]:
    modal_prices = db.sql(f"""
        SELECT item, date_trunc('month', sold_at)::DATE AS month_start, price FROM till_lines WHERE {MENU_LINE_FILTER}
        GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY item, month_start ORDER BY count(*) DESC, price) = 1
        """)
    observed_prices = {
        (item, month): price for item, month, price in modal_prices.fetchall()
    }
    effect_index = {
        level: i
        for i, level in enumerate({level for key in observed_prices for level in key})
    }
    design_matrix = np.zeros((len(observed_prices), len(effect_index)))
    component_ids = np.arange(len(effect_index))
    for row, (item, month) in enumerate(observed_prices):
        design_matrix[row, [effect_index[item], effect_index[month]]] = 1
        component_ids[component_ids == component_ids[effect_index[item]]] = (
            component_ids[effect_index[month]]
        )
    effects = np.linalg.lstsq(
        design_matrix, np.log(list(observed_prices.values())), rcond=None
    )[0]
    months = {month for _, month in observed_prices}
    for item in {item for item, _ in observed_prices}:
        for month in months:
            if component_ids[effect_index[item]] == component_ids[effect_index[month]]:
                fitted_price = float(
                    np.exp(effects[effect_index[item]] + effects[effect_index[month]])
                )
                yield item, month, observed_prices.get((item, month)), fitted_price
