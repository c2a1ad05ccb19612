"""skewkit: skew-resistant joins, site embeddings and clustering on Spark DataFrames.

The library works on visit logs of (address, site) pairs and on the text shards that connect
the steps of a site-embedding workflow:

* ``skewkit.sources``   -- read, validate and load tab-separated text shards.
* ``skewkit.functions`` -- column expressions (vector arithmetic, strict number parsing,
  portable hashing) that stay inside Spark's code-generated stages.
* ``skewkit.operators`` -- DataFrame-to-DataFrame operators: salted skew join, frequency
  sketches, vocabularies, spherical and Euclidean k-means, sampled-softmax training, reports.
* ``skewkit.streaming`` -- Structured Streaming versions of the visit-log jobs.
* ``skewkit.plans``     -- table-level jobs that read a folder of Parquet tables and compose
  the operators.

Operators never create a session; they take DataFrames and column names.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's own functions with the closures Spark sends to Python workers, so
# executors run Arrow kernels and stream callbacks without the package being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
