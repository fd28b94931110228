"""Column expressions and task-code shipping shared by the operators."""
