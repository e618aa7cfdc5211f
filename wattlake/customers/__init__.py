"""Customer identity resolution, record history and sales analytics."""
