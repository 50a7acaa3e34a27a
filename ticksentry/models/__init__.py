"""Models trained on tick history."""
