"""CLI tests, run in-process against synthetic exports."""

import inspect

import pytest

from tarmac import catalog
from tarmac.cli import main
from tarmac.model import GOLD_COLUMNS
from tests.comparing import collect_sorted_rows
from tests.feeds import row, write_export

pytestmark = pytest.mark.usefixtures("spark")


def test_warehouse_commands_end_to_end(spark, tmp_path, capsys):
    export_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "report")
    folders = [str(export_dir), str(tmp_path / "warehouse")]
    write_export(export_dir, "flights", 0, [row("flights", "F1", 0)])
    write_export(export_dir, "bookings", 0, [row("bookings", "B1", 0)])
    assert main(["init", *folders, "--only", "flights", "bookings"]) == 0
    assert "fact_booking" in capsys.readouterr().out

    for chunk, key in ((".1", "B2"), (".2", "B3")):
        write_export(
            export_dir, "bookings", 1, [row("bookings", key, 1, currency="GBP")], chunk
        )
        assert main(["follow", "bookings", *folders]) == 0
        assert main(["refresh", folders[1]]) == 0
    assert (
        main(["report", "top_airlines_by_revenue", folders[1], "--output", output_dir])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        ("Zed Air", 3, 332.0)
    ]
    assert (
        main(["sql", folders[1], "SELECT max(booking_id) || '!' FROM fact_booking"])
        == 0
    )
    assert "B3!" in capsys.readouterr().out
    assert main(["history", folders[1]]) == 0
    assert "|flights|1|" in capsys.readouterr().out.replace(" ", "")
    assert main(["train", "demand_forecast", folders[1], str(tmp_path / "model")]) == 0
    assert spark.read.parquet(str(tmp_path / "model" / "forecasts")).count() == 7


def test_rejected_load_returns_error_exit_code(tmp_path, caplog):
    write_export(tmp_path / "exports", "airports", 1, [row("airports", "", 1)])
    folders = [str(tmp_path / "exports"), str(tmp_path / "warehouse")]
    assert main(["replay", *folders, "--strict", "--only", "airports"]) == 1
    assert "airports batch of 2025-09-01 has defects" in caplog.text


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "fewest_legs\n    Which airports" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("jobs", "given"), [(catalog.REPORTS, []), (catalog.MODELS, ["folder"])]
)
def test_warehouse_provides_all_required_job_inputs(jobs, given):
    for name, job in jobs.items():
        parameters = inspect.signature(job).parameters.values()
        required = {param.name for param in parameters if param.default is param.empty}
        assert required <= {*GOLD_COLUMNS, "source", *given}, name
