"""Operators that prepare a text corpus for training language models.

All operators read the `doc_id` and `text` columns and follow these conventions unless documented otherwise:

- Null text is treated as an empty string, and empty input produces an empty result.
- Text is processed in full, with no length limit.
- Documents are identified by the composite key (`doc_id`, `text`), so IDs may be null or duplicated. Rows with the
  same key each receive the same result exactly once.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
