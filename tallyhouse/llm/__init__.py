"""Operators that prepare text, vectors and dialogues for training language models.

The ledger does not depend on this package. Install its dependencies with the ``llm`` extra.
"""
