"""Preparing text corpora for language-model training as Spark jobs.

Each module holds one operator that takes and returns DataFrames; the jobs
that apply them to stored tables are in ``jobs``. Functions that run on
executors travel with the job, so executors need only the public libraries,
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
