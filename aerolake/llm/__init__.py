"""Training-data preparation on Spark: filtering, formatting, deduplication, redaction and mixing of text tables."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the query, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
