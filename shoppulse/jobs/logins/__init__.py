"""Login jobs: failed login analysis and attack detection."""
