"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* all input rows and columns are returned, and an output column overwrites an input column of the same name;
* null text is treated as an empty string, and long text is never truncated;
* documents are ordered by ``doc_id``, with nulls last and ties broken by a hash of the text;
* rows with the same id and text are treated as one document and all receive that document's result;
* empty input produces empty output.

Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its tasks without having the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
