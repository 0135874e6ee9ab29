"""Read employee data and publish results atomically, so readers never see partial writes."""
