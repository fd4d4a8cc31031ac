"""End-to-end jobs. Each composes operators, publishes tables under an output folder and returns its main result."""
