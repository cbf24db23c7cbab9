"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Operators take DataFrames with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and texts are never truncated.
- Rows with the same ``doc_id`` and ``text`` are one document and all get the same result.
  Rows with the same id (including null) but different text are distinct documents.
- Documents are ordered by id, nulls first, with ties broken by a hash of the text.
- Extra input columns never collide with internal ones, whatever their names. When an operator
  passes input columns through, a result column replaces the input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
