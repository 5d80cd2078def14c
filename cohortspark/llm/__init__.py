"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Also provides exact text and vector search, and conversation repair. The text operators take a DataFrame with a
string column `text` and, if they compare documents, an integer `doc_id`. Each operator documents how it handles
edge cases. Operators that add columns overwrite any input column of the same name and preserve all other input
columns.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
