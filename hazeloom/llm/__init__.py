"""Text corpus preprocessing for language-model training: filtering, deduplication, redaction and packing.

Every operator processes texts in full, without truncation. It reads only the columns it references, so other
columns may have any name. Empty input produces an empty result with the usual schema.
"""
