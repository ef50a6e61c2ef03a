"""Preparation of language-model training data: quality, near copies, contamination, mixing, tokens and archives.

Functions of this package that run inside Spark tasks travel to the executors with the task, so the
executors need numpy, pyarrow and the tokenizer or compression library in use, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
