"""Models trained on the tables. Fitting runs in Spark, and predictions are plain column expressions."""
