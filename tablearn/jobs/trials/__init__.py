"""Jobs that predict free trial conversion and extract the decision rules behind it."""
