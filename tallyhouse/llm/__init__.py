"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and:

- Null text is treated as empty, and text is never truncated.
- Each row is a separate document, even if its id is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Reports ignore all other columns. Filters pass them through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
