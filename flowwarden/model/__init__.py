"""The random-forest flow classifier: training, scoring and evaluation."""
