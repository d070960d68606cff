"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, every document operator follows these conventions:

- Each input row is returned with result columns appended. An input column with the same name as a result
  column is overwritten; all other columns pass through, regardless of name.
- Null text is treated as empty, and an empty input table produces an empty output table.
- Texts are never truncated. A task processes a quarter of a megabyte per batch, or a single longer text.
- Rows with the same id and text are treated as one document, and each receives that document's result.
- Rows with a null id are not compared with other documents.
"""
