"""Training, tuning and explanation of treatment effect models."""
