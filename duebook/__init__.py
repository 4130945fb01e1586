"""Payment terms, due dates and receivables reporting on Apache Spark."""
