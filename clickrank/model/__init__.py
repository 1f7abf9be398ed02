"""Click model: training data, feature encoding and gradient-boosted trees from Spark MLlib."""
