"""Operators that turn raw web pages and documents into a corpus for training language models.

This is a standalone package: nothing else in the library imports it.

Unless documented otherwise, an operator returns one row per input row, including duplicates, with
its output columns added. Output columns replace input columns of the same name, and all other
columns pass through unchanged. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialise the package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
