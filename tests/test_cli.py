"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from pricetrail.cli import main
from tests.support.compare import to_sorted_rows
from tests.support.files import read_csv_lines, write_master

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("command", "options", "output", "records"),
    [
        ("publish", ["--tag", "btl"], "btl_Items", 1),
        ("change-logs", ["--item", "Olives", "Alpha Btl"], "Change_Log_Index", 2),
        ("item", ["--item", "Olives"], "Daily_Prices", 6),
        (
            "explore",
            ["--item", "Alpha Btl", "--below", "85", "--day", "2024-01-05"],
            "Low_Price_Lines",
            3,
        ),
    ],
)
def test_report_commands(tmp_path, command, options, output, records):
    assert main([command, write_master(tmp_path), str(tmp_path), *options]) == 0

    assert len(read_csv_lines(tmp_path / output)) == 1 + records


def test_imported_file_can_be_queried(tmp_path):
    assert main(["import", write_master(tmp_path), str(tmp_path / "data")]) == 0
    assert (
        main(["query", str(tmp_path / "data"), str(tmp_path), "--name", "item_catalog"])
        == 0
    )

    assert to_sorted_rows(pq.read_table(tmp_path / "item_catalog.parquet"))[0] == (
        "Alpha Btl",
        1,
        2,
        3,
    )
    assert len(read_csv_lines(tmp_path / "Btl_Items")) == 1 + 3


def test_screen_command_writes_accepted_lines(tmp_path):
    write_master(tmp_path / "inbox")

    assert main(["screen", str(tmp_path / "inbox"), str(tmp_path)]) == 0

    assert len(pq.read_table(tmp_path / "accepted_lines")) == 14


def test_missing_source_reports_error(tmp_path, capsys):
    assert main(["publish", str(tmp_path / "absent.csv"), str(tmp_path / "out")]) == 1

    assert "absent.csv does not exist" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_list_command_prints_query_descriptions(capsys):
    assert main(["list"]) == 0

    assert "The 20 best sellers" in capsys.readouterr().out
