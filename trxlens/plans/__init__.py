"""Complete jobs over a folder of tables, one function per report."""
