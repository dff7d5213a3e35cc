"""Operators that turn web pages and raw documents into training data for language models.

A documents table has ``doc_id`` and ``text`` columns. Row-wise operators return the passthrough
columns listed in ``keep``, followed by their own output columns. All other columns are ignored, and
an output column replaces a passthrough column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
