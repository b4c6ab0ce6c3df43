"""Operators that turn raw documents, web pages and conversations into language-model training data.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- They select only the columns they need, so extra input columns never cause name collisions.
- Null text is treated as an empty string, and empty input yields empty output.
- Operators that compare rows treat the id as a unique document key. Rows with a null id are
  dropped and the rest are deduplicated by id: see :func:`duecourse.llm.corpus.deduplicate_by_id`.
"""
