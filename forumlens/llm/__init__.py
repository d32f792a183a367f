"""Operators that prepare text corpora for training language models.

Each module holds one operator; :mod:`forumlens.llm.queries` applies them to stored
tables. The package's functions are pickled by value, so that Spark's Python workers
need NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
