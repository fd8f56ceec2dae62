"""Feature engineering and Spark ML models for arrival-delay prediction."""
