"""Jobs that fit models to the campaign's history to help plan the coming weeks."""
