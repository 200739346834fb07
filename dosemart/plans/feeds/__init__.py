"""Jobs that flatten, search and audit landed search responses."""
