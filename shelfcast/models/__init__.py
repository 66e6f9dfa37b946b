"""MLlib models, and the operators that fit, compare and apply them."""
