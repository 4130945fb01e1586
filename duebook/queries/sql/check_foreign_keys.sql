SELECT DISTINCT * FROM {orphans}
