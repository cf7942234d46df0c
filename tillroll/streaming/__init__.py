"""streaming of tillroll."""
