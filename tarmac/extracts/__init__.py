"""Simple operational extracts and aggregates computed directly from a folder of feed tables."""
