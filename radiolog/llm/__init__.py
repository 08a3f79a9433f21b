"""Text corpus preprocessing for language model training. The rest of the library does not depend on it.

Operators read only the specified input columns, so other columns never cause name collisions.
Texts are processed in full, without truncation.
"""
