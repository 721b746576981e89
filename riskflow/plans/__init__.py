"""Batch jobs. Each takes a SparkSession, an input directory and an optional output directory, and returns its result.

Jobs that share an output directory can read each other's output, and are safe to rerun after an interruption.
``records``, ``job_runner``, ``model_store`` and ``drift_store`` contain steps shared by batch and streaming jobs.
Each ``*_sql`` module contains equivalent DuckDB queries that tests use to verify the corresponding jobs' results.
"""
