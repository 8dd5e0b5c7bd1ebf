"""Operators that prepare text corpora for language-model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator processes full texts
and documents how it handles nulls, empty strings, duplicate rows and extra columns.
Deduplication operators compare raw bytes; the others replace invalid UTF-8 with U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
