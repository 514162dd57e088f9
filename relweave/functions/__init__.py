"""Column functions shared by the domain jobs (all JVM-side expressions)."""
