"""Batch jobs: each reads tables from `data_dir`, applies operators and returns a DataFrame.

Jobs that write output take `out_dir`, which defaults to a new directory under the shared one.
"""
