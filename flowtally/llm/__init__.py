"""Operators for preparing language-model training data.

Every operator works on ordinary DataFrames and reads only the columns it is
told to; other columns pass through untouched. Python steps run on Arrow
batches inside tasks, and this package is sent to the executors by value, so
it needs no installation there.
"""

from flowtally.shipping import ship_by_value

ship_by_value(__name__)
