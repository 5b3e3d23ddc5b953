"""Preparing text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each one to a folder of tables. Nothing else in the library imports this
package. Its functions travel with the tasks that call them, so executors need
numpy and pyarrow but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
