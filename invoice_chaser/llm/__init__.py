"""Operators that turn a text corpus into training data for language models.

Text operators take a DataFrame with an integer `doc_id` and a `text` column. Vector operators take
one with an integer `vec_id` and an `embedding` column. Other columns, regardless of name, are ignored,
or passed through unchanged when an operator returns the documents themselves. Empty input produces
an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
