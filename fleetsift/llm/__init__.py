"""Text preparation for language model training: cleaning, deduplication, scoring and mixing.

The operators read documents from the columns ``doc_id`` and ``text``, and web pages from
``page_id``, ``url`` and ``html``. All other columns, regardless of name, are ignored by reporting
functions and passed through unchanged by functions that return input rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
