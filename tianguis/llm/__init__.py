"""Training data preparation for text and embeddings. Not imported by the rest of the library."""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
