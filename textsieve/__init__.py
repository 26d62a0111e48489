"""textsieve: web-text curation as Spark DataFrame jobs.

Cleaning, junk filters, exact and near deduplication, positional splits,
exports, search-hit scoring, an analysis cache with cost accounting, and
streaming versions of the running jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions shipped to executors (pandas UDFs, grouped-map functions)
# travel by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
