"""Analyses kept current as readings arrive, with progress that survives restarts."""
