"""Domain-agnostic DataFrame operators that take keys, grids and anchors as parameters.

Column names are treated literally, so ``size.class`` and ``2005`` are valid names. Names starting with
an underscore are reserved for the operators' temporary columns. The exceptions are ``chains``,
``clipping`` and ``medians``, which reject names that are not plain identifiers.
"""
