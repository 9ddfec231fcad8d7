"""Call graph analysis for executions and the objects they belong to."""
