"""Prepare a text corpus for training a language model: filter, deduplicate, tokenize and pack.

A documents table has ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

- Null text is treated as empty, and long texts are never truncated.
- Every input row gets a result, including duplicates and rows with a null id. Rows with the same id
  but different text are distinguished by ``version``, a hash of the text.
- Extra columns are ignored regardless of their names, and filters pass them through unchanged.
- Empty input produces empty output.

Most operators scan their input more than once, so pass them a materialized table. Intermediate
results are written to the shared directory set by ``spark.checkpoint.dir``, so losing an executor
requires recomputing at most one pass.
"""

from minutetally.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
