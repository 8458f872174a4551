"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. Row-level operators add their results
as columns, overwriting input columns of the same name. Operators that compare rows return a narrow
DataFrame with one row per input row. `starloom.llm.queries` runs each on a directory of tables.
"""
