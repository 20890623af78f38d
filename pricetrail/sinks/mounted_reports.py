"""Executor-side writer for reports on a mounted disk.

Without its native library, Hadoop spawns a process to set permissions on each local file and directory it creates. That
takes many times longer than writing a short report.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa

from pricetrail.distributed.shipping import runs_on_executors

_PART_FILE_NAME = "part-00000-report.csv"


@runs_on_executors
def write_single_parts(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted (`report`, `header`, `line`) rows to one file per report, and yield the names of skipped reports.

    A report is skipped if it has a null line, or if its directory contains a file that the new one would not overwrite.
    """
    batch_columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        for batch in batches
    )
    rows = (row for columns in batch_columns for row in zip(*columns))
    for (report, header), report_rows in groupby(rows, lambda row: row[:2]):
        report_dir = f"{root}/report={report}"
        lines = [row[2] for row in report_rows]
        os.makedirs(report_dir, exist_ok=True)
        if None in lines or set(os.listdir(report_dir)) - {_PART_FILE_NAME}:
            yield pa.record_batch({"report": [report]})
            continue
        # Write to a hidden temp file that readers ignore, then rename atomically so a crash cannot expose a partial report.
        temp_path = f"{report_dir}/.{uuid.uuid4().hex}.draft"
        with open(temp_path, "wb") as file:
            file.write("\n".join([header, *lines, ""]).encode())
        os.replace(temp_path, f"{report_dir}/{_PART_FILE_NAME}")
