"""Sources and sinks: staging feeds, JSON Lines documents and versioned table publishing."""
