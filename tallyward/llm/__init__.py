"""Preparation of text corpora and embeddings for training language models.

The rest of the library does not depend on this subpackage. Operators take and return DataFrames;
`queries` applies them to a directory of tables.
"""

from tallyward.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)
