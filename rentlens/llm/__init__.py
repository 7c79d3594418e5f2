"""Preparing a text corpus for language-model training, as Spark jobs.

Every operator reads only the columns it names, so inputs may carry further
columns of any name.  :mod:`rentlens.llm.jobs` applies each operator to the
stored ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.
"""
