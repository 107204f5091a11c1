"""Entity resolution for passenger records, within and across the two source systems."""
