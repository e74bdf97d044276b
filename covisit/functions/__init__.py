"""Column expressions shared by the operators, and SQL function registration."""
