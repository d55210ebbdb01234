"""Spark jobs for perishable stock: guarded ledger, expiry reports, alerts, intake and streaming.

Python functions that run on executors (the ledger fold, streaming state
functions, the Unicode normaliser) are shipped by value, so executors need
only PySpark's own dependencies, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
