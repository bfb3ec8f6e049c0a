"""Models built on the star schema. Each is trained on history and scored on held-out data."""
