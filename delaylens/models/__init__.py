"""Machine learning models: feature encoding, regression, k-means and PCA."""

SEED = 42
