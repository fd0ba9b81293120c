"""Output storage: the data lake layout, its writers, and shared scratch space."""
