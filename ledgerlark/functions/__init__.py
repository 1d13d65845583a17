"""Column-expression helpers: money, dates and text.  All run JVM-side."""
