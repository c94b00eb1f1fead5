"""Batch operators over the shop dimension and the payment and view facts.

Every operator takes DataFrames and returns a lazy DataFrame; none opens a
session, collects rows or names a path. Facts are always aggregated to one
row per shop (or per shop and bucket) before they meet the dimension, so a
busy shop is reduced map-side and the join input grows with the number of
shops, not with the number of events.
"""
