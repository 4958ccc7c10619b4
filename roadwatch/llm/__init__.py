"""Operators that prepare a text corpus for training a language model.

A documents table has an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- each input row produces one output row, even if its id is null or the row is a duplicate;
- other columns are passed through, but an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
