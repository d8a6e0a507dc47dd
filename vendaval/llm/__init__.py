"""Operators that turn raw documents, web pages and embeddings into training data.

Shared conventions:

- Input columns are specified by keyword arguments. Operators that return their input rows preserve
  the other columns, and output columns overwrite existing columns with the same name.
- IDs are integers. Inputs may be read several times, so they should be stored tables.
- Character-based operators decode invalid UTF-8 as U+FFFD. The others operate on bytes.
- Intermediate results are written to the shared checkpoint directory, so losing an executor only
  requires rerunning its tasks.
- Python tasks process batches of bounded size, regardless of partition size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
