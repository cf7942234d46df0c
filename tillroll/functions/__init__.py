"""functions of tillroll."""
