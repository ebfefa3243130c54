"""Continuous and incremental loading of the call log."""
