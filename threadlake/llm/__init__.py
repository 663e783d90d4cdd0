"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator returns every input row with its output columns added.
Input columns with the same name as an output column are overwritten, and all others pass through
unchanged. Null text is treated as an empty string, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
