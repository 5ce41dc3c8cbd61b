"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column and, where needed, a ``doc_id``. Null text is
always treated as empty, and words are delimited by ASCII whitespace. Text is never truncated, and
empty input produces empty output. Other input columns never affect the result; columns added by an
operator overwrite existing columns of the same name.

Multi-step operators execute eagerly and checkpoint their results under
``spark.checkpoint.dir``, so losing an executor only requires recomputing the current step.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
