"""Model training and scoring on the feature table with Spark MLlib."""
