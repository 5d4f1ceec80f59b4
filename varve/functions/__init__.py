"""Column expressions for timestamps, hashed keys, strict JSON and typed items. All of them run in the JVM."""
