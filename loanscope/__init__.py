"""loanscope: loan-panel risk features and anomaly scoring as Spark DataFrame jobs.

The package turns mortgage origination tapes and monthly performance reports into
per-loan risk features, fits anomaly detectors on normal training loans, measures
them by average precision and ROC AUC, and fuses them into one score per loan.

Layout:
  sources/    reading, validating and publishing the input tables; file sinks
  functions/  null-safe column helpers, exact distributed quantiles, ranking metrics
  operators/  cleaning, static and series features, scaling, neighbours, detectors,
              fusion and tuning, each a function from DataFrames to DataFrames
  plans/      the assembled feature table and the end-to-end jobs
  streaming/  Structured Streaming jobs over the performance feed
"""

import sys

from pyspark import cloudpickle as _cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Python workers need no installed copy of this package: functions shipped to
# them (Arrow kernels, grouped-map and stateful functions) are pickled by value.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
