"""Models trained on the call logs and the result tables."""
