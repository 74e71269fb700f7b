"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack.

The input is a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless an
operator documents otherwise:

- Null text is treated as empty. Each text is processed whole, so task memory must be many times
  its size.
- Each row is a separate document, even if it is a duplicate or its ``doc_id`` is null.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
