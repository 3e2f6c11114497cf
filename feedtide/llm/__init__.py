"""Operators that prepare a corpus for language model training.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless an operator
documents otherwise, edge cases are handled as follows:

* Null text is treated as empty, and long text is never truncated.
* Operators that evaluate each row independently keep every row, including duplicates and rows with
  a null id.
* Operators that compare documents need a unique key. They drop rows with a null id and deduplicate
  by id, keeping the row with the lexicographically greatest text.
* Other columns are never read. Where they are passed through, an output column overwrites any input
  column of the same name.
* Empty input produces an empty result with the usual schema.
"""
