"""Training data preparation for language models: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. ``README.md`` in this directory describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
