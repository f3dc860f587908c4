"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization and packing.

Operators take a DataFrame and return it with their result columns added. An input column with the same
name as a result column is overwritten; all other columns pass through. Every input row produces its own
result, including duplicates and rows with nulls. Null text is treated as an empty string, and invalid
UTF-8 bytes as U+FFFD. An empty input produces an empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
