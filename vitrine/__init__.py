"""vitrine: Spark jobs for crawled retail product catalogs.

The library turns fetched storefront pages and landed listing payloads into a
deduplicated product catalog, profiles and compacts tables, encodes
categorical features and trains cross-validated boosted-tree regressors.
Everything is expressed with DataFrames, built-in Spark SQL functions and
``pyspark.ml`` stages so that Catalyst plans the work and it scales out.

Sub-packages:

* ``sources``   -- declared-schema table readers, raw file scans, landing store.
* ``functions`` -- Column helpers: text stripping, payload repair, typed JSON
  access and the HTML extraction helper.
* ``operators`` -- DataFrame -> DataFrame operators and ``pyspark.ml`` stages.
* ``plans``     -- whole jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's Python helpers (the few Arrow UDFs) by value with each
# job, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
