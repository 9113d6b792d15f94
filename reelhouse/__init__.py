"""reelhouse: a Spark-native warehouse and reporting library for a chain of film-rental stores.

It loads the shop's raw table exports (or a SQL-text dump of them) into a typed
Parquet warehouse, audits the load, and answers the shop's reports as Spark
DataFrame plans that run unchanged from a laptop to a large cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions shipped to executors (vectorised UDFs, grouped-map
# functions) are serialised by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
