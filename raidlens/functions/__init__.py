"""Column expressions shared by the operators: variant access, ability tags, display text."""
