"""Preparation of text corpora for training language models.

Every operator takes a table of documents (an id column and a text column;
other columns are ignored or carried along) and returns a DataFrame.  A null
text counts as empty everywhere.  Operators that need per-text Python run it
in Arrow batches inside Spark tasks; ``jobs`` holds the end-to-end jobs that
read a data folder.

The package's functions travel to the workers by value, so executors need
the third-party libraries but not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
