"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a string column `text` and, where documents refer to each other, an
integer `doc_id`. Unless documented otherwise:

- null text is treated as an empty string, and texts are never truncated;
- each input row produces one output row, so duplicates are preserved and empty input produces empty output;
- other columns pass through unchanged, including nulls, unless an output column of the same name replaces them.

Nothing outside this package depends on it.
"""
