"""Readers and writers for input tables, the lakehouse, the paginated API and report files."""
