"""Operators that turn a raw text corpus into training data for language models.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, each input row produces one result, empty input produces
empty output, and other columns are ignored. A *word* is a run of characters other than ASCII
whitespace. See :mod:`shelfready.llm.jobs` for the built-in jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
