"""Column expressions for sale lines, item names and text fields. None of them runs a job."""
