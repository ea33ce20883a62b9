"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library depends on this package. See its ``README.md`` for an overview.
"""

import sys

from ledgermill.runtime import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
