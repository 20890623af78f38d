"""Training data preparation for language models: filtering, deduplication, scoring, mixing and token output.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Unless documented
otherwise, null text is treated as empty, text is never truncated, null and duplicate IDs are allowed, and each input
row produces its own result, so empty input produces empty output. Other columns do not affect the result, and an output
column overwrites any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
