"""Models trained on the commission history."""
