"""Preparation of text corpora for training language models.

Executors need no copy of this package: functions that run in tasks travel with the task.
"""
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
