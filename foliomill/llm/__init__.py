"""Text corpus preprocessing for language model training.

- Filtering: ``toxicity``, ``language``, ``lm_scoring``, ``credentials``.
- Deduplication: ``exact_dedup``, ``jaccard``, ``suffix_dedup``, ``embedding_dedup``.
- Mixing and tokenization: ``source_mixing``, ``bpe``.
- ``queries`` applies each of them to the tables in a data directory.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Nothing else in foliomill depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
