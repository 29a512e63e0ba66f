"""Column expressions for names, dates and prices. All run in the JVM, without Python UDFs."""
