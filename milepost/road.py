"""Constants for the position feed: field names, codes and units."""

# The eight fields of a position report, in the order they appear in an input line.
REPORT_FIELDS = ("time", "vid", "speed", "xway", "lane", "dir", "seg", "pos")

# Composite key of a segment: one mile of one carriageway.
SEGMENT_KEYS = ("xway", "dir", "seg")

# Codes for the `lane` field.
ENTRY_LANE = 0
FIRST_TRAVEL_LANE = 1
LAST_TRAVEL_LANE = 3
EXIT_LANE = 4

# Codes for the `dir` field. Positions and segment numbers increase towards the east.
EASTBOUND = 0
WESTBOUND = 1

# Nominal upper bounds of `seg` and `speed`. Both start at 0, and no job enforces either bound.
LAST_SEGMENT = 99
TOP_SPEED = 100

# Times are in whole seconds, positions in feet and speeds in miles per hour.
MINUTE = 60
HOUR = 3600
DAY = 86400
FEET_PER_MILE = 5280

# Seconds between consecutive reports from a healthy tag.
REPORT_INTERVAL = 30

# 150 miles per hour. Faster movement is treated as a data error.
MAX_FEET_PER_SECOND = 220
