"""Operators that turn crawled pages, documents and chats into training data for language models.

The rest of the library does not depend on this package. See `README.md` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
