"""Column -> Column helpers; every one is a built-in Spark expression, evaluated in the JVM."""
