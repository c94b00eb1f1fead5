"""Structured Streaming jobs over the payment topic: running counters per
shop and city, a live top-10, and landing messages into a payment table.

Every job keeps its progress and state in a checkpoint folder, so a stopped
or failed job resumes where it left off. Sinks are written so that a
micro-batch delivered twice leaves the same result.
"""
