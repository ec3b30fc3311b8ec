"""EEG seizure monitoring on Apache Spark: ingest recordings and live samples, score them, alert and evaluate."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the numpy helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
