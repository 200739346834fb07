"""Entity resolution jobs that identify names and IDs referring to the same entity."""
