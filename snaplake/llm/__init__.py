"""Operators that turn raw documents into a training corpus.

Each operator accepts a DataFrame with any schema and adds its result columns. Existing columns
with the same names are overwritten, and all others pass through. Rows are keyed by id and text
together, so null and duplicate ids are safe.

Texts are always processed in full. Their length is limited only by task memory: an operator needs
a few dozen bytes per byte of the longest text.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with each job so that it need not be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
