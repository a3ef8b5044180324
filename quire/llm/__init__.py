"""Operators for preparing language-model training text, each a Spark job over a table of texts.

Every operator takes a DataFrame and the names of its key and text columns, reads only those columns,
and so is not disturbed by other columns.  A null text counts as an empty one unless the operator's
docstring says otherwise.
"""
