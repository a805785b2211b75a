"""Operators that prepare text and vectors for training language models.

Functions of this package travel to the executors inside their tasks, so the
package has to be installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
