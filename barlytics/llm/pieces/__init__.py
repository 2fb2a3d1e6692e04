"""SentencePiece encoding and decoding, with each encoded piece aligned to its span in the original text.

``coding`` provides the DataFrame operators; ``normalizing`` provides normalization with alignment tracking.
"""
