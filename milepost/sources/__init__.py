"""Readers and writers for input tables, report lines, CSV results and restartable outputs."""
