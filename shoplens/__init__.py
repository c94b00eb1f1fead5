"""shoplens: shop, payment and page-view analytics on Apache Spark.

The library is a set of plain functions from DataFrames to lazy DataFrames
(``shoplens.operators``), readers and writers for delivered files, relational
imports and warehouse tables (``shoplens.sources``), column expressions shared
by all of them (``shoplens.functions``), Structured Streaming jobs for the live
payment counters (``shoplens.streaming``) and runnable jobs that bind those
pieces to a folder of tables (``shoplens.plans``).
"""

__version__ = "0.1.0"
