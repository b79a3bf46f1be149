"""Text preparation for LLM training: filtering, deduplication, tokenization and archiving.

Operators read the ``doc_id`` and ``text`` columns and document how they handle any others. Nothing
else in the library depends on this package.
"""

from pyspark import cloudpickle

import doorstep

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(doorstep)
