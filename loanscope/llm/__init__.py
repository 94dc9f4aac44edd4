"""Preparation of text corpora for language-model training.

Each module holds one operator and, at its end, the job that applies it to a
whole table.  Operators take DataFrames and column names, read only the
columns they need, and never depend on other columns of their input.  Jobs
take ``(spark, folder)``, where the folder holds ``documents``, ``pages``,
``benchmark`` and ``conversations`` as Parquet tables.
"""
