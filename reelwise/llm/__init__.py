"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization."""

from pyspark import cloudpickle

import reelwise

# Serialize the few functions each task needs by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(reelwise)
