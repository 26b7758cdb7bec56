"""Table storage: the warehouse for outputs and the cluster's checkpoint folder for scratch data."""
