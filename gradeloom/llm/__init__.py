"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its operators share two conventions: an
output column overwrites any input column with the same name, and all other columns pass
through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
