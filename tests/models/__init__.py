"""Brute-force reference models of the named queries, in plain Python with no shared query code.

Each model is named after its query, takes ``Tables`` and yields tuples in the query's column order.
"""
