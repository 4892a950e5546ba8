"""Prepare a text corpus for language-model training: filter, deduplicate, mix and encode it.

Operators take DataFrames and select only the columns they need, so extra columns never cause
conflicts. ``queries`` runs each operator on a directory of tables with its production settings.
Nothing else in the library depends on this package.
"""
