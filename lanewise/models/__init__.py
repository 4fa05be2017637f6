"""Training and evaluation of the speed, congestion and incident models."""
