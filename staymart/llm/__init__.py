"""Text corpus preprocessing for language-model training.

The operators take a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

* null text is treated as empty, and long text is never truncated;
* each input row produces one output row, including duplicates and rows with a null id;
* other columns are ignored, regardless of their names;
* empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task, so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
