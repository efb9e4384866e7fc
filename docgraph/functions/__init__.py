"""Column functions shared by the decoders and the graph mapping."""

from docgraph.functions.columns import element_id, helpful_ratio, key_of, seconds_to_timestamp, seq
from docgraph.functions.text import literal_to_json

__all__ = ["element_id", "helpful_ratio", "key_of", "literal_to_json", "seconds_to_timestamp", "seq"]
