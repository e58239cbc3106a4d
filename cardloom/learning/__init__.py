"""ML models trained on the stored tables. Feature engineering, training and scoring use Spark."""
