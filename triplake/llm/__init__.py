"""Text preprocessing for LLM training: filtering, deduplication, redaction and mixing.

The operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Rows with a null or duplicate ``doc_id`` are each evaluated on their own text.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only NumPy, pandas and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
