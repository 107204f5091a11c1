"""Business reports over the star schema. Parameters are named after the gold tables they take."""
