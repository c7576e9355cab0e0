"""Models trained on the clean layer."""
