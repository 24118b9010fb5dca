"""Sixteen input lines and hand-calculated expected outputs for the standard jobs."""

LINES = [
    "30,7,70,0,4,0,10,52800",  # Its windows use event time 30 as their timestamp, not the window start.
    "30,3,61,0,1,0,12,63360",  # Same timestamp as vehicle 7, so arrival order puts it second.
    "60,7,75,0,4,0,10,55000",  # Vehicle 7 is counted twice; its average of 72.5 rounds down to 72.
    "90,4,60,0,2,0,10,53000",  # Exactly at the speed limit, so not a radar hit.
    "120,5,90,1,4,1,10,54000",  # Westbound; only the radar job filters on direction.
    "150,6,99,1,3,0,13,68640",  # Just past the radar's segment range.
    "180,8,99,1,0,0,9,47520",  # Just before the radar's segment range.
    "900,4,95,1,1,0,10,53500",  # Vehicle 4 changes expressway; its average is still reported on expressway 0.
    "1799,9,65,0,2,0,11,58080",  # The last second of a radar window.
    "1800,10,66,0,2,0,11,58100",  # The first second of the next radar window.
    "1830,10,20,0,2,0,11,59000",  # Vehicle 10 averages below the limit but is still a radar hit.
    "3599,2,90,1,4,1,10,57000",  # The last second of hour 0; ties with vehicle 5 on average speed.
    "3600,7,0,0,4,0,10,56000",  # The first second of hour 1.
    "3630,7,1,0,1,0,10,56020",  # The average of 0.5 rounds down to 0.
    "3700,1,80,2,1,1,10,57500",  # Produces the same output row as hour 3.
    "10805,1,80,2,4,0,10,52900",  # Hour 2 is empty, and hour 3 is the final window.
]

EXIT_USAGE = sorted(["30,0,4,2", "120,1,4,2", "3600,0,4,1", "10805,2,4,1"])
RADAR_HITS = sorted(
    ["30,0,4,[7 - 3 - 7 - 9]", "900,1,1,[4]", "1800,0,1,[10]", "10805,2,1,[1]"]
)
AVERAGES = sorted(["7,0,72", "4,0,77", "5,1,90", "2,1,90", "7,0,0", "1,2,80", "1,2,80"])
FASTEST = sorted(["4,0,77", "5,1,90", "7,0,0", "1,2,80", "1,2,80"])
