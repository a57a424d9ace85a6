"""Jobs and queries over the layer tables."""
