"""Corpus preparation for LLM training: archive, extract, score, deduplicate and pack.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, or of web pages with
`page_id`, `url` and `html`. Additional columns may have any name. `queries` runs each operator on a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
