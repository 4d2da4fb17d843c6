"""Column expressions. All run in the JVM, except the Arrow UDF image transforms in ``pixels``."""
