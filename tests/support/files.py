"""A sample master CSV and helpers for reading job output without Spark."""

from __future__ import annotations

import csv
from pathlib import Path

# Synthetic test data. Olives sets the history start date, Alpha has a low price at a house table, B&B is out of order
# and changes price after the last trading day, gamma has a lowercase tag, and every Delta sale is excluded.
MASTER_CSV = """\
Date,Day_Date,Item,Price,Table,Payment
2024-01-01 18:00:00,2024-01-01,Olives,4.0,1,Cash
2024-01-02 19:00:00,2024-01-02,Alpha Btl,80.0,2,Cash
2024-01-02 21:00:00,2024-01-02,Alpha Btl,80,3,Card
2024-01-04 18:00:00,2024-01-04,Alpha Btl,90.0,,
2024-01-05 18:00:00,2024-01-05,Alpha Btl,32.5,100,Cash
2024-01-05 20:00:00,2024-01-05,Alpha Btl,90.0,4,Cash
2024-01-04 12:00:00,2024-01-04,Delta Btl,20.0,200.0,Cash
2024-01-03 17:00:00,2024-01-03,B&B / Btl70,6.0,5,Cash
2024-01-03 18:00:00,2024-01-03,B&B / Btl70,3.6,5,Cash
2024-01-02 20:00:00,2024-01-02,B&B / Btl70,6.0,6,Cash
2024-01-03 19:00:00,2024-01-03,B&B / Btl70,6.0,6,Cash
2024-01-07 01:00:00,2024-01-06,B&B / Btl70,7.0,7,Cash
2024-01-03 12:00:00,2024-01-03,gamma btl,9.0,8,Cash
2024-01-05 12:00:00,2024-01-05,Delta Btl,20.0,9,Credit
"""


def write_master(folder: Path, text: str = MASTER_CSV, name: str = "master.csv") -> str:
    """Write a CSV file exactly as given and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def read_csv_rows(folder: Path | str) -> list[list[str]]:
    """Return a single header followed by the records of all part files in a folder, in filename order."""
    parts = []
    for part in sorted(Path(folder).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    assert all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def read_csv_lines(folder: Path | str) -> list[str]:
    """Return the rows from `read_csv_rows` as comma-joined strings."""
    return [",".join(row) for row in read_csv_rows(folder)]


def read_csv_outputs(folder: Path) -> dict[str, list[str]]:
    """Read every CSV output under a folder with `read_csv_lines`, keyed by relative path."""
    outputs = {part.parent for part in folder.rglob("*.csv")}
    return {
        str(output.relative_to(folder)): read_csv_lines(output) for output in outputs
    }
