"""Operators that prepare a corpus for training language models.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Reports have one row per input row and contain only report columns. Operators that return
  documents preserve all input columns, regardless of name, and keep ``n_chars`` in sync with the
  text.
* "First" means the lowest ``doc_id``, with nulls last. Different texts that share an id are
  distinct documents, ordered by their hash.
* Rows with the same id and text are treated as one document and all receive the same result.
* Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
