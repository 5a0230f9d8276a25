"""silverline: declarative, incremental batch ETL on Spark.

A load names typed CSV (or table) inputs, a transformation and a target
table. Inputs are parsed under declared schemas, enriched with key digests
computed on the executors, conformed to the target schema and merged
insert-only: only rows whose merge key the target lacks are appended.

Every step is a plain DataFrame function:

* ``silverline.sources``    -- CSV dialects, delivered-line parsing, tables
* ``silverline.functions``  -- column expressions and the MD4 digest
* ``silverline.operators``  -- conforming, merging, enrichment, reports
* ``silverline.plans``      -- whole jobs: transactions, loads, specs
* ``silverline.streaming``  -- the same loads as Structured Streaming jobs
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

__version__ = "0.1.0"

# Ship this package's code with the Python functions Spark sends to executors
# (digests, lookups), so workers need not have the package installed, for
# example when the driver runs from a source checkout.
register_pickle_by_value(sys.modules[__name__])
