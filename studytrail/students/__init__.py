"""Student data: the roster and its history, activity timelines and reports for schools."""
