"""Batch jobs over the catalogue, playlists and plays.

Each ``<topic>_sql`` module provides reference DuckDB queries for ``<topic>``. The tests compare
their results with the output of the Spark jobs.
"""
