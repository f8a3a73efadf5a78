"""Price-direction models: training, selection, storage, scoring and diagnostics."""
