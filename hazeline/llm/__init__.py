"""Operators that prepare text for training language models.

Each module contains one DataFrame transformation or a shared helper.
`queries` applies them to the tables in a data directory. The rest of the library does not depend on
this package.
"""
