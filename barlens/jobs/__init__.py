"""Restartable jobs that update stored tables incrementally, one batch at a time."""
