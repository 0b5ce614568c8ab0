"""Column functions shared by the operators: labels, time, e-mail test, numbers."""
