"""Global models trained across all series rather than per series."""
