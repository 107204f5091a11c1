"""Merges passenger snapshots from two source systems, either of which may lag by days."""

from tarmac.model import PASSENGERS
from tarmac.plans import loads
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.export_folder import ExportFolder
from tarmac.streaming.runs import SnapshotBuffer


def merge_passengers(exports: ExportFolder, warehouse: Warehouse) -> None:
    """Merge the dates that are complete in both systems into silver, and buffer the rest.

    A late file never causes a passenger to be deactivated. A date that one system skipped is
    rejected and does not block later dates.
    """
    buffer = SnapshotBuffer(exports, f"{warehouse.folder}/streams/passengers")
    complete_through = buffer.take_in(PASSENGERS.feeds)
    loads.load_silver(warehouse, buffer, last=complete_through, entities=[PASSENGERS])
