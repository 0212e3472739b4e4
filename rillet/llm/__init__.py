"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and
beside it a job ``(spark, base_dir) -> DataFrame`` that applies the operator to
a whole table.  Functions that run on executors are shipped with the tasks, so
executors need PySpark, numpy, pyarrow and the tokenizer libraries only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
