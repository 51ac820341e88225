"""Feature encoding, model training, evaluation and scoring."""
