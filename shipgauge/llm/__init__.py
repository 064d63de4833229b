"""Operators that turn a large text corpus into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these
conventions:

* Null text is treated as an empty string, and empty input produces empty output.
* Other columns pass through, unless overwritten by a result column with the same name.
* A null ``doc_id`` sorts last. Rows with the same ID but different text are distinct documents, in
  an arbitrary but deterministic order. Rows with the same ID and text get the same result.
* Texts are always processed whole, so a task's memory use is proportional to its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
