"""Training-data operators: deduplication, filtering, scoring and packing of text documents.

Every operator takes DataFrames and returns DataFrames; the functions that take
``(spark, tables)`` apply one operator to a folder's whole ``documents`` or
``pages`` table with production parameters.

What all operators here share:

- A NULL text is an empty text, unless an operator says otherwise.
- Input columns other than the ones an operator names are ignored, whatever
  they are called; stages that return documents return them unchanged.
- Repeated rows are separate rows and each gets its result.
- An empty table gives an empty result with the usual columns.
"""
