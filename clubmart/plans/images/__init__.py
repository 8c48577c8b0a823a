"""Image service: upload validation, processing, seven-day retention and monitoring."""
