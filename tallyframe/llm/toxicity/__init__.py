"""Weakly supervised toxicity scoring: ``label_model`` combines votes from ``voters`` to train the ``classifier``."""
