"""Text corpus preprocessing for language-model training.

The operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. All
of them follow these rules, and each documents any additional edge cases:

* Rows with a null id are dropped, because they cannot be identified in the output.
* Null text is treated as empty. Texts are never truncated, regardless of length.
* Extra columns have no effect on an operator, regardless of their names.
* Empty input produces empty output.

``hoplake.llm.queries`` applies each operator to a directory of input tables.
"""
