"""operators of tillroll."""
