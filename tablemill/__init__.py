"""Spark jobs for data profiling, feature engineering, model training and prediction.

* ``functions``: column expressions.
* ``operators``: generic ``DataFrame -> DataFrame`` transformations.
* ``models``: distributed training and inference.
* ``sources``: schemas, readers and writers.
* ``plans``: batch jobs, grouped by domain.
* ``streaming``: streaming jobs that monitor a landing directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
