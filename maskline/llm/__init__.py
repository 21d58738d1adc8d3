"""Operators that turn a corpus of documents into training data for language models.

All operators take a DataFrame with an integer `doc_id` and a string `text`, and handle edge cases consistently:

- Rows with a null `doc_id` cannot be referenced, so they are excluded from processing and output.
- Null text is treated as an empty string. Text is never truncated.
- Extra columns are never read unintentionally, regardless of their names.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles duplicate rows and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
