"""Operators for preparing language-model training data from web-scale text.

Nothing else in the library imports this package. `jobs` holds one runnable
job per operator; the other modules hold the operators themselves.
"""
