"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
may scan it more than once. The rules below apply to all operators; see each docstring for
operator-specific edge cases.

* Null text is treated as empty, and text is never truncated.
* Each input row is a document, even if its ``doc_id`` is null or duplicated. "Earlier" means a
  smaller ``doc_id``. Null IDs sort last, and ties are broken by a hash of the row.
* Reporting operators return ``doc_id`` and their own output columns, one row per input row.
  Filtering operators return input rows with all their columns. Additional input columns can
  therefore have any name.
* Empty input produces an empty DataFrame with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
