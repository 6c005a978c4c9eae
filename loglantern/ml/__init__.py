"""Feature engineering and model training, selection, explainability and persistence."""
