"""Operators that turn raw documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns. Each operator documents how it handles nulls, ties
and duplicate rows, and all operators follow these rules:

- Texts are processed in full and never truncated.
- Empty input produces an empty result with the usual schema.
- An operator that adds columns preserves all existing columns, whatever their names, and
  overwrites one only if it has the same name as an added column.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
