"""Column-level building blocks: row text, identifiers, tokens, cell text, casts."""

from twinrows.functions.casting import convert, raw_text
from twinrows.functions.text import cell_text, fingerprint, identifier, row_text, tokens, type_name, value_pieces

__all__ = [
    "cell_text",
    "convert",
    "fingerprint",
    "identifier",
    "raw_text",
    "row_text",
    "tokens",
    "type_name",
    "value_pieces",
]
