"""Sources: landed JSON-lines days, finished log files and the event topic."""
