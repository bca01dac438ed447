"""Operators that prepare text corpora and embeddings for model training.

Python code of this package that runs on executors is shipped by value with
the task, so executors need only PySpark and the public libraries it imports.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
