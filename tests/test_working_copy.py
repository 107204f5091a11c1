"""Test that a multi-snapshot load does not fully materialize valid superseded records."""

from unittest.mock import patch

from tarmac.model import FLIGHTS
from tarmac.plans import loads, silver
from tests.comparing import assert_same_rows
from tests.feeds import row, write_export


def test_only_invalid_records_are_fully_materialized(warehouse, tmp_path):
    for offset, flight_date in [(1, "2025-10-01"), (2, "soon"), (3, "2025-10-01")]:
        flight = row(
            "flights", "F1", offset, airline=f"A{offset}", flight_date=flight_date
        )
        write_export(tmp_path / "exports", "flights", offset, [flight])
    loads.land(warehouse, str(tmp_path / "exports"))

    with patch.object(
        silver, "materialize", wraps=silver.materialize
    ) as materialize_spy:
        loads.load_silver(warehouse, warehouse.bronze, entities=[FLIGHTS])
    materialized_df = materialize_spy.call_args.args[0].select("flight_id", "airline")
    assert_same_rows(materialized_df, [("F1", None), ("F1", "A2"), ("F1", None)])
    assert [
        flight.airline for flight in warehouse.silver(FLIGHTS).read().collect()
    ] == ["A3"]
    (quarantined_row,) = warehouse.quarantine(FLIGHTS).read().collect()
    assert (
        quarantined_row.raw_value == "soon"
        and '"airline":"A2"' in quarantined_row.raw_row
    )
