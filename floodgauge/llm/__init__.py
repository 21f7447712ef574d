"""Operators that turn a web crawl into training data for language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
