"""Star-schema warehouse building and reporting on Spark DataFrames."""
