"""Model training, persistence and scoring for access data."""
