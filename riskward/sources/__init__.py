"""Read input tables and data deliveries, and write outputs so that an interrupted job can resume."""
