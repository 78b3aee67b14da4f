"""Preparation of text corpora for training language models.

Code that runs in executors is sent with each job, so only the driver needs
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
