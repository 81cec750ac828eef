"""Models trained on ratings and purchases."""
