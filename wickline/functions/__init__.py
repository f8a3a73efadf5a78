"""Column expressions. All run in the JVM, support streaming, and are independent of session time zone and ANSI mode."""
