"""Feature engineering, tree classifiers and hyperparameter tuning on Spark ML."""
