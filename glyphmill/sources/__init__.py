"""Readers and writers for input tables, IDX files, and tables maintained by jobs."""
