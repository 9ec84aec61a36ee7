"""Operators for preparing language-model training data.

Each module holds one operator and, at its end, the job that runs it over a folder of
tables (``job(spark, folder)``). Operators take and return DataFrames, accept any names for
the identifier and text columns, and ignore further columns.
"""
