"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and packing.

Operators take DataFrames with a bigint ``doc_id`` and a string ``text``. A *word* is a run of characters other
than ASCII whitespace. Operators that add columns overwrite any with the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
