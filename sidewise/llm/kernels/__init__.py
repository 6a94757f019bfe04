"""Array code that the operators run inside tasks, on slabs of rows of bounded size."""
