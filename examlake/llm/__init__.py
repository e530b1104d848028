"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Every operator takes a DataFrame with `doc_id` and `text`, and handles edge cases the same way:

- Null text is treated as empty, and long texts are never truncated.
- `doc_id` is the document key. Rows with a null key are dropped, and duplicate keys are
  resolved by keeping the maximum text.
- Other columns are ignored, regardless of their names.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
