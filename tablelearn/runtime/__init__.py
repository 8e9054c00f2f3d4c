"""Session configuration, the shared scratch directory and other runtime utilities."""
