"""Readers and writers: delivered text files, relational imports, warehouse
tables and the payment topic."""
