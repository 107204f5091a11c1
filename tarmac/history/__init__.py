"""History not retained in current-state tables: prior versions, absences and restated revenue."""
