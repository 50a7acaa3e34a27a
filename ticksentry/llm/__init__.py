"""Prepare text corpora for language-model training: filtering, deduplication, mixing, tokenization and sharding.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this package.
"""

from ticksentry.session import register_pickle_by_value

register_pickle_by_value(__name__)
