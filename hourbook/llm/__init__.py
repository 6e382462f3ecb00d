"""Operators that prepare text, vectors and web pages as training data for language models."""

import sys

from pyspark import cloudpickle

# The helpers that run inside tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
