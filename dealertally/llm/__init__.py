"""Operators that turn raw documents into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

* A document is a row with ``doc_id`` and ``text``. Null text is treated as an empty string.
* Documents are ordered by ``doc_id`` (nulls last), then by a hash of the text. Rows with the same ID and
  text are considered the same document and are processed identically.
* Extra columns do not affect an operator. An output column overwrites any input column of the same name.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to the session's shared directory, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
