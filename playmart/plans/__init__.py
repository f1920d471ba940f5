"""End-to-end batch jobs that read sources, apply the model and commit to a warehouse."""
