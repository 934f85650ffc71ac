"""Column functions (JVM built-ins, no Python in the row path) and user-function helpers."""
