"""Runnable jobs: each binds operators to a folder of tables.

Every job takes ``(spark, tables)`` where ``tables`` is a folder holding
``NAME.parquet`` per table, and returns a lazy DataFrame. Jobs that must
write (warehouse loads, stream checkpoints, counter stores) write under the
session's shared checkpoint folder (:func:`shoplens.session.run_folder`).

Where a job's result can be stated in SQL, the SQL sits beside it as a
constant named for what it computes, written for DuckDB over views named
after the tables; the test suite compares the two.
"""
