"""The jobs: each function turns feeds into one result DataFrame.

Every job has a ``run_<job>(spark, base_dir)`` companion that reads the feeds
it needs from ``base_dir`` and returns the result.
"""
