"""Repair the structure of chat transcripts with minimum-cost edits.

``repair`` provides the DataFrame operator, and ``grammar`` the weighted parser it runs on each segment of turns.
"""
