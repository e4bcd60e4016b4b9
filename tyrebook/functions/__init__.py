"""Column expressions shared by the operators (text, money, status)."""
