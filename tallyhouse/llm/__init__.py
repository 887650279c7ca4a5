"""Operators that preprocess a text corpus for LLM training. The rest of the library does not depend on them.

Each operator takes DataFrames and reads only the specified columns, so other columns may have any
name. Ids are integers. ``queries`` applies the operators to the tables in a data directory.
"""

from tallyhouse.execution import pickle_module_by_value

pickle_module_by_value(__name__)
