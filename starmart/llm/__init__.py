"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library depends
on this package. Install its dependencies with ``pip install starmart[llm]``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
