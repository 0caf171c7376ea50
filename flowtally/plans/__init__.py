"""Query plans over the traffic tables and the end-to-end jobs."""
