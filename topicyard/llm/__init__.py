"""Prepare training data for language models: filter, deduplicate, decontaminate and tokenize.

Document operators read ``doc_id`` (BIGINT) and ``text`` and ignore all other columns, regardless
of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
