"""Column expressions shared by the feeds and reports; all of them run inside the JVM."""
