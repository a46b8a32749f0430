"""Query plan helpers that preserve parallelism on large, skewed data.

These are not DNS-specific. The operators use them instead of a plain window, range join or
broadcast hint.
"""
