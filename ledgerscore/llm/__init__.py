"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents (an id and a text);
``queries`` applies them to a folder of tables.  Nothing else in the library
imports this subpackage.
"""
