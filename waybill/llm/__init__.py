"""Operators that prepare a text corpus for training language models. Nothing else in Waybill depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need Waybill installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
