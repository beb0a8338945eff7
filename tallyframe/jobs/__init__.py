"""Batch jobs that read from input paths and write to output paths.

Each module provides ``run``, which takes a session and paths, and ``main``, its CLI entry point. Run a job with
``python -m tallyframe.jobs.<name>`` or pass its file to ``spark-submit``.
"""
