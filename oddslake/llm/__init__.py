"""Text corpus preprocessing for language model training.

The operators take documents (`doc_id`, `text`), web pages (`page_id`, `url`, `html`) or embeddings (`vec_id`,
`embedding`). Null text is treated as empty, and empty input produces empty output. Extra columns, regardless of name,
are ignored by reports and preserved by filters. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
