"""Operators that turn raw text corpora into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
