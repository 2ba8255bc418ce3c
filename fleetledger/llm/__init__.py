"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Those with a ``keep`` argument pass
the listed input columns through to the output and drop the rest. On a name collision, the output
column replaces the input column. Nothing else in the library depends on this package.
"""
