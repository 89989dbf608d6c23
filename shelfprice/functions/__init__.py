"""Column expressions shared by the listing jobs. All run inside the JVM."""
