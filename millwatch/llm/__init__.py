"""Operators that prepare a text corpus for training language models. See this package's README.md.

Nothing else in the library imports this package. Its modules are pickled by value and shipped with
the tasks that use them, so millwatch does not need to be installed on executors.
"""

from millwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)
