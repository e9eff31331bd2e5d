"""Report plans built from the operators, and the table-reading jobs behind each query."""
