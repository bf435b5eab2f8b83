"""Text corpus and embedding preprocessing for language-model training.

Document operators take a DataFrame with ``doc_id`` and ``text``; vector operators take one with ``vec_id`` and
``embedding``. Extra columns never affect the result. Operators that return their input rows pass extra columns through,
overwriting any that share a name with an output column. Empty input produces empty output.

``queries`` applies each operator to the tables in a directory. Nothing else in the library depends on this package.
"""
