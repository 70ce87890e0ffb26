"""Course view jobs: audiences, user preferences and recommendations."""
