"""Batch jobs that write tables and reports, and return their main result.

Each job writes under `out_dir`, which defaults to a new directory in `spark.checkpoint.dir`.
Rerunning a job overwrites its outputs. Inputs are never modified.
"""
