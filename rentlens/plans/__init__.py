"""Composed jobs over a folder of stored tables.

Functions named after a job (``market.pet_share``, ``recommend.recommend_similar``
...) take ``(spark, folder)`` and return a DataFrame, so a scheduler or
``python -m rentlens`` can run any of them by name.  ``*_job`` functions take
DataFrames and explicit output folders for use inside larger pipelines, and
the ``*_SQL`` constants state the same results in plain SQL over the stored
tables, as a cross-check.
"""
