"""Training, scoring and tuning on top of MLlib."""
