"""Text preprocessing for LLM training: filtering, deduplication, counting and packing.

Unless documented otherwise, operators read an integer `doc_id` column and a `text` column, ignore
all other columns, and treat null text as an empty string. Empty input produces an empty result.
"""

from feedscope.session import register_pickle_by_value

register_pickle_by_value(__name__)
