"""Models of groups, distances and individual tracks, trained on the tables."""
