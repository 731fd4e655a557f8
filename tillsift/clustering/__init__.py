"""K-means over one standardised numeric feature and one one-hot encoded categorical feature."""
