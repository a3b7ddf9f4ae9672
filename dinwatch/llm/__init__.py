"""Text corpus preparation for language model training: filtering, deduplication and mixing.

A document DataFrame has an integer ``doc_id`` column and a ``text`` column. These rules apply to
every operator; see each operator's docstring for its specific behaviour:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. An operator that adds columns
  overwrites input columns of the same name and passes the rest through unchanged.
- All randomness is hash-based, so results are independent of partitioning and task retries.
"""

import sys

from pyspark import cloudpickle

# Serialize the array code with its tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
