"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. ``queries`` applies each
operator to the tables of a folder; the top-level ``corpus_pipeline`` chains five
of them.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with each job, so the executors need
# numpy, pandas, pyarrow and the hashing and tokenizer libraries, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
