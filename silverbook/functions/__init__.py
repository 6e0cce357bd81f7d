"""Column expressions over bronze cells and labels."""
