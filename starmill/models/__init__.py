"""Rating prediction models: training, tuning, persistence, scoring and evaluation."""
