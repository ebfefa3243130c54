"""Warehouse wiring and the jobs that load and report on it."""
