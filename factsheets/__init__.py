"""Turn collections of bond-fund factsheets into coded monthly time series on Spark.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column``
functions.  ``factsheets.queries`` wires them into ready-to-run jobs of
``(spark, tables_dir)`` over a folder of Parquet tables.

The few functions that run in Python workers (the document decoder, the
file writer and the card text clean-up) are shipped with the tasks by
value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
