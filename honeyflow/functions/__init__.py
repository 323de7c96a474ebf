"""Column expressions shared by the operators: text, JSON, IP and severity rules."""
