"""Operators that prepare text and vectors as language-model training data.

Each module holds one operator: a function from DataFrame to DataFrame with
its own parameters, and a thin job ``(spark, tables_dir)`` that applies it to
a whole table. Nothing outside this package imports it.
"""

import sys

from terrapulse.session import send_by_value

# Kernels travel with their tasks, so executors need no copy of this package.
send_by_value(sys.modules[__name__])
