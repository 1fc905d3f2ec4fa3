"""Prepare text corpora for training language models: filter, deduplicate, scan, tokenize and shard.

Every operator takes ``docs``, a DataFrame with an integer ``doc_id``, a string ``text`` and any other columns.
Unless its docstring says otherwise, these rules apply:

* The output has one row per row of ``docs``, so duplicate input rows produce duplicate output rows and an empty
  input produces an empty output.
* A null text is treated as an empty string. Texts of any length are processed without truncation.
* A null ``doc_id`` is a valid ID and sorts first.
* Extra columns never affect the result, regardless of their names. Operators that filter or rewrite documents
  pass them through. Operators that add a column overwrite any existing column with the same name.
"""
