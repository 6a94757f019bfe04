"""Models that train on past competitions and make predictions for later ones."""
