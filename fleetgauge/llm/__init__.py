"""Operators that turn crawled text into training data for language models.

Nothing else in the library imports this package. A document is a row with an integer ``doc_id``
and a ``text`` column. Operators that return documents preserve all other columns, regardless of
name, except that an output column overwrites an input column of the same name.
"""

from fleetgauge.session import register_module_by_value

register_module_by_value(__name__)
