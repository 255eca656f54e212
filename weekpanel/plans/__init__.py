"""Composite jobs: the weekly load, the per-file ordered load and the staging jobs."""
