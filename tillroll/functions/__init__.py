"""Column expressions for text, dates, money and contacts. None of them leaves the JVM."""
