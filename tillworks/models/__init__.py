"""Models trained on the retail data. Each has a training step and a scoring step."""
