"""Jobs that predict next month's views and inactivity from monthly subscriber observations."""
