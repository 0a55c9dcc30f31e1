"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. ``queries`` binds each operator to the tables
of a data folder.

Unless an operator says otherwise, null text is treated as empty, ids may be null or duplicated,
and an output column overwrites an input column of the same name while all others pass through.
"""
