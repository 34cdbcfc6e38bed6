"""Clean, deduplicate, score and tokenize a text corpus for language-model training.

Every operator takes a DataFrame with a ``text`` column and, where documents must be identified, an integer
``doc_id``. These rules apply to all operators; see each operator's docstring for additional ones:

* Null text is treated as empty, and texts of any length are processed without truncation.
* Empty input produces an empty result with the usual schema.
* Added columns overwrite input columns of the same name. Other input columns never affect the result.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
