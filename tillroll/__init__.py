"""tillroll: receipt and shopping-basket analytics on Spark.

Cleans raw point-of-sale exports, audits their quality, classifies products as prepared food by
rules and fuzzy menu matching, and reports basket KPIs, day-part profiles, rankings and
co-purchases, as composable DataFrame transformations.
"""

import sys

from pyspark import cloudpickle

# Functions of this package reach the workers by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
