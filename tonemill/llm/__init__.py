"""Operators that prepare a text corpus for language model training. See README.md in this folder for details.

All operators follow the same conventions. Null text is treated as an empty string. Input columns pass through unless
an output column of the same name replaces them. Empty input produces empty output. Row-wise operators return a result
for every row, including duplicates. Texts are never truncated, and each needs tens of times its size in task memory.
"""

from tonemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
