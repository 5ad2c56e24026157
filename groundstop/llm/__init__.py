"""Text preprocessing for language models: filtering, deduplicating, scoring, archiving and packing documents.

Operators accept any DataFrame with the required columns, usually ``doc_id`` (bigint) and ``text``.
The jobs in :mod:`groundstop.llm.jobs` apply them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
