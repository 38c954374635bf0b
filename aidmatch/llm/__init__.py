"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a ``text`` column (and ``doc_id`` where needed) and adds result columns.
Unless documented otherwise, there is one output row per input row, including duplicates; null text is treated
as empty; other columns pass through; and a result column overwrites any input column of the same name.
"""

from pyspark import cloudpickle

import aidmatch

# Pickle the package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(aidmatch)
