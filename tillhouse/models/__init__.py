"""Models trained on the stored transactions, with their held-out evaluation."""
