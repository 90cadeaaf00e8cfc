"""Prepare text corpora for language models: filter, deduplicate, score, tokenize and pack.

Operators take a DataFrame with a `text` column; some also need `doc_id`. They share these rules:

- Null text is treated as empty, and texts are never truncated.
- Other columns pass through unchanged, including nulls, unless an output column has the same name.
- IDs may be null or duplicated. Nulls sort first, and rows sharing an ID are distinguished by text.
- Empty input produces an empty result with the usual schema.

The NumPy helpers are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
