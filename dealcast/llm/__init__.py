"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library depends on this package. :mod:`dealcast.llm.queries` applies each
operator to a source folder, and ``corpus_pipeline.py`` chains five of them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
