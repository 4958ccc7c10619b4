"""Schema, key columns and sort orders for position reports."""

REPORT_FIELDS = ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

# Reports in the archive and on the live feed also include the time the collector received them.
ARCHIVE_SCHEMA = "time int, vid bigint, spd int, xway bigint, lane int, dir int, seg int, pos int, received int"

# Keys for one direction of a highway, and for a segment in that direction.
ROAD_KEY = ("xway", "dir")
SEGMENT_KEY = ("xway", "dir", "seg")

# Keys for a vehicle in one direction of a highway, and for a vehicle in one segment.
TRACK_KEY = ("vid", "xway", "dir")
PASSAGE_KEY = ("vid", "xway", "seg", "dir")

# Unique key for a vehicle stop.
STOP_KEY = (*PASSAGE_KEY, "pos", "time1")

# Event-time order. Lane and speed are extra tiebreakers, used only where they can affect the result.
TIME_ORDER = ("time", "seg", "pos")
FULL_TIME_ORDER = (*TIME_ORDER, "lane", "spd")

# Arrival order of input lines.
LINE_ORDER = ("file_id", "line_no")

# Precedence for conflicting versions of a report: the version that sorts highest is kept.
VERSION_ORDER = ("xway", "dir", "seg", "pos", "lane", "spd")
