"""Analyses and models, with one package per domain.

Each package contains DataFrame transformations, a ``queries`` module that runs them on a directory of
tables, and a ``sql`` directory with equivalent DuckDB queries where the logic can be expressed in SQL.
"""
