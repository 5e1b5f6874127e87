"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and search.

A documents table has `doc_id` and `text` columns, plus any number of others. Rows with the same `doc_id` and `text`
are treated as the same document. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
