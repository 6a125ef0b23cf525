"""Price model training, evaluation, persistence and selection."""
