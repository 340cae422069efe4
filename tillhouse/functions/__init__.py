"""Column expressions shared by the jobs. All are row-level or aggregate expressions."""
