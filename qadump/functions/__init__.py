"""Column expressions shared by the loaders."""
