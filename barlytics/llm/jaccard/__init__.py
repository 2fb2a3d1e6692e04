"""Exact Jaccard similarity join on word shingles, using prefix filtering with token combinations.

``shingles`` orders each document's shingles by corpus frequency, ``signatures`` indexes the rarest tokens of each set,
``verification`` computes exact similarities, and ``join`` combines these stages.
"""
