"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Reporting operators ignore all
other columns; operators that filter or transform documents pass them through, regardless of name.
Nothing else in the library depends on this package.
"""
