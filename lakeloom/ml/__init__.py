"""The flower classifier: reading, splitting, training, persistence and scoring."""
