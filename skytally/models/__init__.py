"""Models trained on stored observations."""
