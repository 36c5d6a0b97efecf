"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and tokenisation.

Document DataFrames have an integer ``doc_id`` and a ``text`` column. Nothing else in keyfold depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, Arrow and regex installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
