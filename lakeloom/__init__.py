"""lakeloom: PySpark jobs for reports, file and database movement, topics,
a flower classifier and restartable streams, written as DataFrame code."""
