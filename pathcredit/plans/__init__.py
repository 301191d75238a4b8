"""A study wired from the operators, and the end-to-end jobs."""
