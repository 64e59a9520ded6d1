"""Models trained on the snapshot history."""
